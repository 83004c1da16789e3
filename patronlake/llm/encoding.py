"""Whole-text token ids with a public tokenizer file, a memo of words in front of it.

Byte-pair vocabularies split a text at white space before they merge, so the
ids of a text are the ids of its white-space-bounded pieces one after another.
Most pieces of a corpus repeat; each worker process keeps the ids of those it
met first and asks the tokenizer only for the others.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

END_OF_DOCUMENT = 2
MEMO_ENTRIES = 600_000
# How byte-level vocabularies spell a space.
SPACE_LETTER = "\u0120"
# Unit separators are white space to Python but not to the tokenizers' patterns.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_PIECES = re.compile(r"\s*\S+|\s+")


class TextEncoder:
    """Token ids as little-endian unsigned 32-bit bytes.

    Serves byte-level vocabularies and those that mark word ends, which ignore
    case and white space. ``memo_entries`` bounds the memory; pieces beyond it
    are encoded anew each time, with the same result. A special token's string
    in a text gives that token, as in the tokenizer's plain call, or with
    ``specials_as_text`` the ids of its characters.
    """

    def __init__(self, tokenizer_file: str, memo_entries: int = MEMO_ENTRIES, specials_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = specials_as_text
        specials = [] if specials_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Texts with one of these are encoded whole.
        self._unsplit = (*_SEPARATORS, os.path.commonprefix(specials)) if specials else _SEPARATORS
        self._model = self._tokenizer.model
        self._marks_word_ends = bool(self._model.end_of_word_suffix)
        self._memo: dict[str, bytes] = {}
        self._free = memo_entries

    def _direct(self, texts: Sequence[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _pieces(self, text: str) -> list[str]:
        if self._marks_word_ends:
            return (text.lower() if text.isascii() else text.encode().lower().decode()).split()
        return _PIECES.findall(text)

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Plain words go straight to the merges; they need no normalizing or splitting."""
        found, others, merge = {}, [], self._model.tokenize
        for piece in pieces:
            word = piece if self._marks_word_ends else piece[1:]
            if word.isascii() and word.isalpha() and (self._marks_word_ends or piece[0] == " "):
                tokens = merge(word if self._marks_word_ends else SPACE_LETTER + word)
                found[piece] = array("I", [t.id for t in tokens]).tobytes()
            else:
                others.append(piece)
        found.update(zip(others, self._direct(others)))
        return found

    def encode(self, texts: Sequence[str | None], end: int | None = END_OF_DOCUMENT) -> list[bytes]:
        """The ids of each text (a null counts as empty), followed by ``end`` unless None."""
        known = self._memo.get
        parts, unknown = [], {}
        for text in texts:
            text = text or ""
            if any(c in text for c in self._unsplit):
                parts.append(self._direct([text]))
                continue
            pieces = self._pieces(text)
            ids = list(map(known, pieces))
            at = -1
            try:
                while True:
                    at = ids.index(None, at + 1)
                    unknown.setdefault(pieces[at], []).append((ids, at))
            except ValueError:
                parts.append(ids)
        for piece, ids in self._encode_new(list(unknown)).items():
            for row, at in unknown[piece]:
                row[at] = ids
            if self._free > 0 and len(piece) < 64:
                self._memo[piece] = ids
                self._free -= 1
        tail = b"" if end is None else array("I", [end]).tobytes()
        return [b"".join(ids) + tail for ids in parts]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, specials_as_text: bool = False) -> TextEncoder:
    """The encoder of this worker process, kept from task to task."""
    return TextEncoder(tokenizer_file, specials_as_text=specials_as_text)


def slices_of(texts: Sequence[str | bytes | None], max_chars: int = 1_000_000) -> Iterator[slice]:
    """Runs of rows of about ``max_chars`` characters; a longer text is a run of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size > max_chars and i > start:
            yield slice(start, i)
            start, size = i, len(text) if text else 0
    if start < len(texts):
        yield slice(start, len(texts))
