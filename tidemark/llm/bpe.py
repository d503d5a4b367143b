"""Byte-pair encoding and decoding by a ``tokenizers`` file whose words end in a mark.

A short word is a contiguous array of parts with the merge rank of each adjacent
pair.  The smallest rank is found by scanning, its boundary is deleted, and the
two ranks beside it are refreshed.  Scanning an array of a dozen entries beats
any queue; words over ``SHORT`` characters, where it no longer does, use a heap
and give the same parts.

Text is normalised and split as the file says: canonical composition, lower
case, then words, single digits and runs of other characters, with white space
dropped.  A worker keeps the result of pieces between spaces in a bounded cache.

Defined cases: a null or empty text has no ids and decodes to an empty text;
repeated rows repeat their result; further columns are ignored.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.encoding import CACHED_PIECES, Cache, byte_letters

SHORT = 64
_NEVER = 1 << 60


class WordBpe:
    """The vocabulary, merges and split rule of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        self.end, self.letters = model["end_of_word_suffix"] or "", byte_letters()
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.ids |= added
        self.names = {i: t for t, i in self.ids.items()}
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.piece = Cache(self._piece, CACHED_PIECES // 2).__getitem__
        self.word = Cache(self._word, CACHED_PIECES // 2).__getitem__
        self.name_of = Cache(self._name_of, CACHED_PIECES // 2).__getitem__

    def parts(self, word: str) -> list[str]:
        """The word's parts after all merges, lowest rank first, leftmost of equals."""
        parts = list(word.encode().decode("latin-1").translate(self.letters))
        parts[-1] += self.end
        if len(parts) > SHORT:
            return self._merge_long(parts)
        rank = lambda i: self.ranks.get((parts[i], parts[i + 1]), _NEVER)
        ranks = [rank(i) for i in range(len(parts) - 1)]
        while ranks and (least := min(ranks)) < _NEVER:
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(i)
            if i:
                ranks[i - 1] = rank(i - 1)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, str, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (r := self.ranks.get((parts[i], parts[after[i]]))) is not None:
                heapq.heappush(heap, (r, i, parts[i], parts[after[i]]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:  # merged since it was offered
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p]

    def _piece(self, piece: str) -> str:
        # Letter by letter: the lower case of a capital sigma doesn't depend on its place here.
        plain = piece.lower() if piece.isascii() else normalize("NFC", piece).replace("Σ", "σ").lower()
        if plain.isalpha():
            return self.word(plain)
        return "".join(map(self.word, self.words.findall(plain)))

    def _word(self, word: str) -> str:
        ids = map(self.ids.get, self.parts(word))
        return "".join([f" {i}" for i in ids if i is not None])

    def encode(self, text: str | None) -> list[str]:
        """The ids piece by piece, in decimal, each after a space."""
        if not text:
            return []
        if self.added and self.added.search(text):
            return [p for i, s in enumerate(self.added.split(text)) for p in ([f" {self.ids[s]}"] if i % 2 else self.encode(s))]
        return list(map(self.piece, text.split(" ")))

    def _name_of(self, ids: str) -> str:
        return "".join([f" {self.names[int(i)]}" for i in ids.split()])

    def decode(self, pieces: list[str]) -> str:
        """The parts of all ids joined by spaces, as files without a decoder are read."""
        return "".join(map(self.name_of, pieces))[1:]


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (decimal, joined by one space) and ``decoded`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer_file)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                encoded = [bpe.encode(t.as_py()) for t in part.column("text")]
                ids, decoded = ["".join(e)[1:] for e in encoded], [bpe.decode(e) for e in encoded]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids string, decoded string")
