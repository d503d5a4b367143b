"""Token ids of whole texts from a byte-level BPE file of the ``tokenizers`` library.

The library's fixed cost for each call and word is far above that of looking up
a known word, and running text repeats its words.  A text is therefore cut at
its single spaces, where the tokenizer's own split rule always cuts, and each
piece that a worker meets again comes from a bounded cache.  New words go to the
library's BPE model.  The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Unicode's White_Space property, which the split rule's \s stands for.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SPACES = regex.compile(f"[{_SPACE}]")
# The published split rule of byte-level BPE files.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+".replace("S", _SPACE))


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE vocabularies:
    printable Latin-1 characters for themselves, the others moved up from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(moved)}


CACHED_PIECES = 1_000_000
CACHED_WORDS = 200_000
CACHED_CHARS = 40


class _Irregular(Exception):
    """A run of white space that has to be split as a whole."""


class Cache(dict):
    """Values by key from ``make``.  A full cache keeps what it has: frequent keys come first."""

    def __init__(self, make: Callable[[str], object], size: int) -> None:
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key: str) -> object:
        value = self.make(key)
        if len(self) < self.size and len(key) <= CACHED_CHARS:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.word = Cache(self._word, CACHED_WORDS).__getitem__
        self.after_space = Cache(self._after_space, CACHED_PIECES).__getitem__

    def _word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.word, _WORDS.findall(text)))

    def _after_space(self, piece: str) -> bytes:
        if not piece or _SPACES.match(piece[0]) or _SPACES.match(piece[-1]):
            raise _Irregular
        if piece.isalpha():  # one word, as most new pieces are
            return self._word(" " + piece)
        if piece[:-1].isalpha() and piece[-1] in ".,":
            return self._word(" " + piece[:-1]) + self.word(piece[-1])
        return self._words(" " + piece)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if not text:
            return b""
        if any(t in text for t in self.added):  # an added token also ends the white space before it
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *pieces = text.split(" ")
        if not pieces or first and _SPACES.match(first[-1]):
            return self._words(text)
        try:
            return self._words(first) + b"".join(map(self.after_space, pieces))
        except _Irregular:
            return self._words(text)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small slices of the batches with the ids of each row's text.

    Slices end at about four million characters, so long texts don't pile up.
    """
    encode = text_encoder(path).encode
    for batch in batches:
        texts, ids, first, chars = batch.column(text), [], 0, 0
        for i in range(batch.num_rows):
            t = texts[i].as_py()
            ids.append(encode(t))
            chars += len(t or "")
            if chars > 4_000_000 or i == batch.num_rows - 1:
                yield batch.slice(first, i + 1 - first), ids
                ids, first, chars = [], i + 1, 0
