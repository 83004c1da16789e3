from __future__ import annotations

import textwrap

from corpus_rows import DOCUMENTS
from patronlake.llm.licenses import LICENSE_WORDINGS, LicenseMatcher, find_licenses


def found(spark, texts):
    df = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCUMENTS).selectExpr("*", "'x' AS license")
    return find_licenses(df).collect()


def test_every_known_wording_is_found_in_its_place(spark):
    wordings = [(name, t) for name, texts in LICENSE_WORDINGS.items() for t in texts]
    texts = [f"Some words é before.\n{t}\nand after" for _, t in wordings]
    rows = {r.doc_id: r for r in found(spark, texts)}
    for i, (name, wording) in enumerate(wordings):
        assert rows[i].license == name and texts[i][rows[i].start:rows[i].start + rows[i].length] == wording


def test_other_versions_and_plain_talk_are_left_alone(spark):
    texts = ["This work is licensed under the GNU General Public License, version 9.", "He lost his driving licence.", None, "",
             "Human rights", "x" * 5000 + " licence " + "y " * 3000]
    assert found(spark, texts) == []


def test_small_changes_are_named_and_long_lines_searched(spark):
    rows = found(spark, ["word " * 20000 + "this work is LICENSED under the new GNU General Public License version 3 " + "word " * 9000])
    assert [(r.license, r.differences) for r in rows] == [("GPL-3.0", "+new")]
    assert len(found(spark, ["Released under the MIT License.\n\nLicensed under CC BY-NC 4.0."])) == 2


def test_neighbouring_lines_give_a_notice_each(spark):
    lines = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY 4.0.",
             "Licensed under CC BY-SA 4.0.", "All rights reserved.", "Released under the MIT License."]
    text = "\n".join(lines)
    rows = sorted(found(spark, [text]), key=lambda r: r.start)
    assert [text[r.start:r.start + r.length] for r in rows] == lines
    assert [r.license for r in rows] == ["MIT", "Apache-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "All-rights-reserved", "MIT"]


def test_headers_and_full_texts_are_told_apart_in_wrapped_comments(spark):
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "ISC", "MIT",
             "Unlicense"]
    texts = ["int x;\n" * 200 + textwrap.indent(textwrap.fill(max(LICENSE_WORDINGS[name], key=len), 70), "    # ") + "\nint y;" * 200
             for name in names]
    # The usual header, word for word.
    texts.append("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public "
                 "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any "
                 "later version.")
    assert [(r.doc_id, r.license, r.covered) for r in found(spark, texts)] == [
        (i, name, 1.0) for i, name in enumerate([*names, "GPL-3.0"])]


def test_compression_picks_every_licence_that_its_wording_confirms():
    matcher = LicenseMatcher(LICENSE_WORDINGS)
    for name, texts in LICENSE_WORDINGS.items():
        for wording in texts:
            noise = " ".join(f"word{i * 7919 % 1009}" for i in range(400))
            for block in (wording, f"{noise}\n{wording}\n{noise}", f"{noise * 5} {wording}"):
                assert name in matcher.candidates(block)
    assert matcher.candidates("") == []


def test_no_documents_and_repeated_ones(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert find_licenses(empty).count() == 0
    assert [r.license for r in found(spark, ["Released under the MIT License."] * 2)] == ["MIT", "MIT"]
