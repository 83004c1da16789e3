"""Finding licence notices by how well known wordings help to compress them.

The surroundings of words on licences or rights are cut out as blocks. Each block
is compressed by zstandard alone and with every licence's wordings as a raw
dictionary; the licences that save bytes are its candidates. They are confirmed
by comparing words: most of a wording must be there, and no number may differ,
since versions make different licences. Where several confirmed licences claim
the same place, the one that saves the most bytes there is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlake.llm.license_wordings import LICENSE_WORDINGS
from patronlake.llm.tables import read_table

LEAST_COVERED = 0.8
# No part of a wording is further from a cue, indented lines included.
CONTEXT_CHARS = 500
# Long blocks are compressed in overlapping pieces, so that one notice in them still shows.
PIECE_CHARS = 2000
_CUES = re.compile(r"licen[cs]|copyright|rights|permission|redistribut|unencumbered", re.IGNORECASE)
_WORDS = re.compile(r"\w+")
_CLOSING = re.compile(r"[^\w\s]*")
FINDING_SCHEMA = "doc_id long, start long, length long, license string, bytes_saved int, covered double, differences string"


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """The surroundings of every cue, overlapping ones joined."""
    start = end = -1
    for cue in _CUES.finditer(text):
        first, last = max(cue.start() - CONTEXT_CHARS, 0), min(cue.end() + CONTEXT_CHARS, len(text))
        if first > end >= 0:
            yield start, end
        if first > end:
            start = first
        end = last
    if end >= 0:
        yield start, end


def _most_changes(wording: Sequence[str]) -> int:
    """How many words may be missing from a wording or new in it."""
    return int((1 - LEAST_COVERED) * len(wording) + 1e-9)


class LicenseMatcher:
    def __init__(self, wordings: Mapping[str, Sequence[str]]):
        import zstandard

        self._plain = zstandard.ZstdCompressor()
        self._primed = {name: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            "\n".join(texts).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, texts in wordings.items()}
        self._wordings = [(name, _WORDS.findall(t.lower())) for name, texts in wordings.items() for t in texts]
        # With so few words changed, at least one run of this length is left whole.
        self._runs: dict[int, dict[tuple[str, ...], list[tuple[int, int]]]] = {}
        for n, (_, wording) in enumerate(self._wordings):
            changes = _most_changes(wording)
            length = -(-(len(wording) - changes) // (changes + 1))
            runs = self._runs.setdefault(length, {})
            for i in range(len(wording) - length + 1):
                runs.setdefault(tuple(wording[i:i + length]), []).append((n, i))

    def saved(self, notice: str, name: str) -> int:
        """Bytes that the licence's wordings save."""
        data = notice.encode()
        return len(self._plain.compress(data)) - len(self._primed[name].compress(data))

    def candidates(self, block: str) -> list[str]:
        """The licences whose wordings help to compress a piece of the block, those that save the most first."""
        best: dict[str, int] = {}
        for start in range(0, max(len(block) - PIECE_CHARS // 2, 1), PIECE_CHARS // 2):
            data = block[start:start + PIECE_CHARS].encode()
            alone = len(self._plain.compress(data))
            for name, primed in self._primed.items():
                best[name] = max(best.get(name, 0), alone - len(primed.compress(data)))
        return sorted((name for name, saved in best.items() if saved > 0), key=lambda name: (-best[name], name))

    def compare(self, words: Sequence[str], wording: Sequence[str]) -> tuple[int, int, float, str] | None:
        """Where the wording lies in ``words``, how much of it is there, and what differs; None where a number does."""
        steps = SequenceMatcher(None, wording, words, autojunk=False).get_opcodes()
        same = [s for s in steps if s[0] == "equal"]
        if not same:
            return None
        inner = [s for s in steps[steps.index(same[0]):steps.index(same[-1]) + 1] if s[0] != "equal"]
        outer = [("delete", s[1], s[2], 0, 0) for s in steps if s not in inner and s[0] in ("delete", "replace")]
        gone = [w for s in inner + outer for w in wording[s[1]:s[2]]]
        new = [w for s in inner for w in words[s[3]:s[4]]]
        if any(w.isdigit() for w in gone + new):
            return None
        return (same[0][3], same[-1][4], 1 - (len(gone) + len(new)) / len(wording),
                " ".join([*("-" + w for w in gone), *("+" + w for w in new)]))

    def find(self, text: str) -> Iterator[tuple[int, int, str, int, float, str]]:
        """Confirmed notices: start, length, licence, bytes saved, share of its wording, differing words."""
        for start, end in candidate_blocks(text):
            likely = self.candidates(text[start:end])
            if not likely:
                continue
            places = [m.span() for m in _WORDS.finditer(text, start, end)]
            words = [text[a:b].lower() for a, b in places]
            shifts = {(n, at - i) for length, runs in self._runs.items() for at in range(len(words) - length + 1)
                      for n, i in runs.get(tuple(words[at:at + length]), ()) if self._wordings[n][0] in likely}
            fitting = set()
            for n, shift in shifts:
                name, wording = self._wordings[n]
                first = max(shift - _most_changes(wording), 0)
                found = self.compare(words[first:shift + len(wording) + _most_changes(wording)], wording)
                if found and found[2] >= LEAST_COVERED:
                    a, b = places[first + found[0]][0], _CLOSING.match(text, places[first + found[1] - 1][1], end).end()
                    fitting.add((-self.saved(text[a:b], name), -found[2], a, b, name, found[3]))
            taken: list[tuple[int, int, str, int, float, str]] = []
            for saved, covered, a, b, name, differences in sorted(fitting):
                if saved < 0 and all(b <= t[0] or a >= t[0] + t[1] for t in taken):
                    taken.append((a, b - a, name, -saved, -covered, differences))
            yield from sorted(taken)


@lru_cache(maxsize=1)
def _matcher(wordings: tuple[tuple[str, tuple[str, ...]], ...]) -> LicenseMatcher:
    return LicenseMatcher(dict(wordings))


def find_licenses(documents: DataFrame, wordings: Mapping[str, Sequence[str]] = LICENSE_WORDINGS) -> DataFrame:
    """Every licence notice in the texts, one row each; texts without one, null or empty give none.

    start and length count characters. Repeated documents repeat their notices.
    """
    fixed = tuple((name, tuple(texts)) for name, texts in wordings.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(fixed)
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for found in matcher.find(text or "")]
            names = ["doc_id", "start", "length", "license", "bytes_saved", "covered", "differences"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FINDING_SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """All licence notices of the corpus."""
    return find_licenses(read_table(spark, folder, "documents"))
