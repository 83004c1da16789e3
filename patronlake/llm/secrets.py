"""Finding secrets in texts with one automaton for all rules.

The rules' expressions are compiled into a single array of transitions, and
every byte of a text moves it once. Where it reports the end of a match, small
automata of that rule alone find the match's start backwards and its full
length forwards. Texts are cut at bytes that bring the automaton back to its
start from anywhere; the parts are walked side by side as NumPy vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlake.llm.automaton import Automaton
from patronlake.llm.encoding import slices_of
from patronlake.llm.tables import read_table


class Rule(NamedTuple):
    """A secret is ``head`` and ``tail`` together; matches with fewer than ``least`` bytes after the head are dropped."""

    kind: str
    head: str
    tail: str
    least: int


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}", 24),
)
# Public formats of keys and tokens.
FORMAT_RULES = (
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]+", 36),
    Rule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    Rule("jwt", "eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "-----BEGIN ", "[A-Z ]*PRIVATE KEY-----", 0),
    Rule("slack", "xox[abeoprs]-", "[A-Za-z0-9-]+", 20),
    Rule("url_password", "[a-z]://[!-.0-9;-?A-~]+:", "[!-.0-9;-?A-~]+@", 3),
)
SECRET_RULES = BASE_RULES + FORMAT_RULES
_PART_BYTES = 2048


class SecretFinder:
    def __init__(self, rules: Sequence[Rule]):
        def whole(rule: Rule) -> str:
            return rule.head + rule.tail

        self.rules = rules
        self.all = Automaton([whole(r) for r in rules], anywhere=True)
        self.ahead = [Automaton([whole(r)]) for r in rules]
        self.back = [Automaton([whole(r)], backwards=True) for r in rules]
        self.heads = [Automaton([r.head]) for r in rules]
        table = self.all.table
        after = np.stack([table[table[:, kind]] for kind in range(table.shape[1])])
        # The state that a pair of bytes leads to from everywhere, else -1.
        self.meeting = np.where((after == after[:, :1]).all(axis=1), after[:, 0], -1).astype(np.int32)
        self.width = table.shape[1]
        self.next = (table * self.width).astype(np.int32).ravel()
        self.classes = self.all.classes.astype(np.uint8)

    def _parts(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where to start, and in which state: at each text, and behind a meeting pair about every _PART_BYTES."""
        meet = self.meeting[rows[:-1], rows[1:]] >= 0
        firsts = bounds[:-1]
        meet[firsts[firsts > 0] - 1] = False
        places = np.append(np.flatnonzero(meet) + 2, len(rows))
        places = np.unique(places[np.searchsorted(places, np.arange(_PART_BYTES, len(rows), _PART_BYTES))])
        places = np.setdiff1d(places, bounds)
        cuts = np.concatenate([firsts, places])
        states = np.concatenate([np.full(len(firsts), self.all.start), self.meeting[rows[places - 2], rows[places - 1]]])
        order = np.argsort(cuts, kind="stable")
        return np.append(cuts[order], len(rows)), states[order]

    def ends(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places where a match ends, ascending, and the automaton's state there."""
        rows = self.classes[data]
        cuts, states = self._parts(rows, bounds)
        lengths = np.diff(cuts)
        longest_first = np.argsort(-lengths, kind="stable")
        at, lengths = cuts[:-1][longest_first], lengths[longest_first]
        states = (states[longest_first] * self.width).astype(np.int32)
        places, found, accepting = [], [], self.all.accepting * self.width
        for count in np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left"):
            at = at[:count]
            states = self.next[states[:count] + rows[at]]
            at += 1
            if states.max() >= accepting:
                hits = np.flatnonzero(states >= accepting)
                places.append(at[hits])
                found.append(states[hits] // self.width)
        if not places:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        places, found = np.concatenate(places), np.concatenate(found)
        order = np.argsort(places)
        return places[order], found[order]

    def find(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Of each text the secrets (kind, start, end) in characters, by start and then by rule.

        Matches of one rule never overlap: the leftmost one counts, as long as it can be.
        """
        data = b"".join(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        view = np.frombuffer(data, dtype=np.uint8)
        out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        places, states = self.ends(view, bounds)
        owners = np.searchsorted(bounds, places, "left") - 1
        text, spans, free = -1, [], []

        def finish() -> None:
            if spans:
                chars = np.flatnonzero((view[bounds[text]:bounds[text + 1]] & 0xC0) != 0x80) + bounds[text]
                out[text] = [(self.rules[r].kind, int(np.searchsorted(chars, a)), int(np.searchsorted(chars, b)))
                             for a, r, b in sorted(spans)]

        for place, state, owner in zip(places.tolist(), self.all.ends[states].tolist(), owners.tolist()):
            if owner != text:
                finish()
                text, spans, free = owner, [], [int(bounds[owner])] * len(self.rules)
            for r, rule in enumerate(self.rules):
                if state >> r & 1 and place > free[r]:
                    start = self.back[r].reach(data, place, free[r])
                    if start < 0:
                        continue
                    end = free[r] = self.ahead[r].reach(data, start, int(bounds[owner + 1]))
                    if end - self.heads[r].reach(data, start, end) >= rule.least:
                        spans.append((start, r, end))
        finish()
        return out


@lru_cache(maxsize=1)
def _finder(rules: tuple[Rule, ...]) -> SecretFinder:
    return SecretFinder(rules)


def with_secrets(documents: DataFrame, rules: Sequence[Rule] = SECRET_RULES) -> DataFrame:
    """Replace ``text`` by ``secrets``: kind, start and end (exclusive) of each one found, in characters.

    A null or empty text has none. All other columns stay, and so does every
    row; a column called secrets is replaced.
    """
    fixed = tuple(rules)
    kept = [c for c in documents.columns if c not in ("text", "secrets")]
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    schema = T.StructType([*documents.select(*kept).schema, T.StructField("secrets", T.ArrayType(span))])
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(fixed)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found = [[dict(zip(("kind", "start", "end"), s)) for s in spans_of]
                     for rows in slices_of(texts, 8_000_000) for spans_of in finder.find(texts[rows])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, spans)], [*kept, "secrets"])

    return documents.select(*kept, "text").mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by base kind, a digest of the base ones and all places."""
    found = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    base = [r.kind for r in BASE_RULES]

    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    return found.withColumn("base", F.filter("secrets", lambda s: s["kind"].isin(base))).select(
        "doc_id", *[F.size(F.expr(f"filter(base, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined("base"), 256).alias("base_sha256"), joined("secrets").alias("spans"))
