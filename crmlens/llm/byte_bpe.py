"""Byte-level BPE encoding and decoding by a table of token ranks.

BPE merges the adjacent pair of lowest rank until none is left.  Instead of
replaying the merges, the encoder looks for the only sequence of tokens in
which every two neighbours are *compatible*: BPE of their joined bytes gives
just these two.  From each position it tries the longest matching token first,
then the shorter tokens that begin it, and steps back where none fits.  A
position found to lead nowhere is never tried again, so the time is linear in
the length of the text, even for one very long word.

Bytes are mapped to the characters U+0000 to U+00FF, so that an Aho-Corasick
automaton over strings can find all tokens in a word in one pass.
"""

from __future__ import annotations

import base64
import gc
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.chunk_memo import Memo, text_lists

#: How texts are cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Finds a space with white space (or the end) on both sides.
INNER_SPACE = re.compile(r"\s (?!\S)").search
#: Pairs of tokens, and words and chunks, that are remembered.
MAX_PAIRS, MEMO_LIMIT = 1_000_000, 200_000


class ByteBpe:
    """Encoder and decoder of one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pieces = regex.compile(pattern).findall
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.spelled = pa.array(self.tokens, pa.binary())
        self.sizes = array("i", map(len, self.tokens))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.agreed: set[tuple[int, int]] = set()
        self._learn_merges()
        self.words = Memo(lambda words: map(self._encode_word, words), MEMO_LIMIT)
        self.spaced = Memo(lambda chunks: self._encode_chunks([" " + c for c in chunks]), MEMO_LIMIT)

    def _learn_merges(self) -> None:
        """The two tokens each token is merged from, and the longest shorter token that begins it."""
        count = len(self.tokens)
        self.shorter = array("i", [-1]) * count
        self.left, self.right = array("i", range(count)), array("i", range(count))
        self.merged: dict[tuple[int, int], int] = {}
        for token, rank in sorted(self.ranks.items(), key=lambda x: x[1]):
            for size in range(len(token) - 1, 0, -1):
                if (start := self.ranks.get(token[:size])) is None:
                    continue
                if self.shorter[rank] < 0:
                    self.shorter[rank] = start
                end = self.ranks.get(token[size:], rank)
                if start < rank and end < rank and self._agree(start, end):
                    self.left[rank], self.right[rank] = start, end
                    self.merged[start, end] = rank
                    break

    def _agree(self, a: int, b: int) -> bool:
        """Whether BPE leaves tokens a and b as they are when their bytes stand side by side.

        Undoes the merges of both, latest first, and looks for a merge across
        the border that BPE would have made before the one undone.
        """
        merged, undone = self.merged, len(self.tokens)
        while True:
            if merged.get((a, b), undone) < undone:
                return False
            inner_a, inner_b = self.right[a], self.left[b]
            if inner_a == a and inner_b == b:
                return True
            # A merge on the right that has the rank of one across the border comes after it.
            if inner_b == b or (inner_a != a and a > b):
                undone, a = a, inner_a
            else:
                undone, b = b + 1, inner_b

    def _compatible(self, a: int, b: int) -> bool:
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
                self.agreed.clear()
            known = self.pairs[a, b] = self._agree(a, b)
            if known:
                self.agreed.add((a, b))
        return known

    def _encode_word(self, piece: str) -> bytes:
        """The ids of one piece as 32-bit integers."""
        word = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if (whole := self.ranks.get(word)) is not None:
            return array("i", (whole,)).tobytes()
        # The longest match at every step is mostly right.
        found = [token for _, token in self.automaton.iter_long(word)]
        if not self.agreed.issuperset(zip(found, found[1:], strict=False)):
            found = self._search(word)
        return array("i", found).tobytes()

    def _search(self, word: str) -> list[int]:
        sizes, shorter, pairs, end = self.sizes, self.shorter, self.pairs, len(word)
        longest = [-1] * (end + 1)
        for last, token in self.automaton.iter(word):
            longest[last + 1 - sizes[token]] = token  # later matches from a position are longer
        dead, found, at, token, before = bytearray(end + 1), [], 0, longest[0], -1
        while at < end:
            while token >= 0:
                if not dead[at + sizes[token]]:
                    if before < 0 or (fits := pairs.get((before, token))) or (fits is None and self._compatible(before, token)):
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at += sizes[token]
                before, token = token, longest[at]
            elif found:
                dead[at] = 1
                token = found.pop()
                at -= sizes[token]
                before = found[-1] if found else -1
            else:
                raise ValueError("the rank file has no token for some byte of the text")
        return found

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # A space and letters are one piece.
        pieces = [[chunk] if chunk[:1] == " " and chunk[1:].isalpha() else self.pieces(chunk) for chunk in chunks]
        known = self.words.ready(pieces)
        return [b"".join(map(known, own)) for own in pieces]

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.

        A space begins a piece unless it has white space on both sides, so texts
        without such spaces are looked up by their space-separated chunks.
        """
        parts = [[text] if INNER_SPACE(text) else text.split(" ") for text in texts]
        chunks = [own[1:] for own in parts]
        known = self.spaced.ready(chunks)
        firsts = self._encode_chunks([own[0] for own in parts])
        return [
            np.frombuffer(first + b"".join(map(known, rest)), np.int32) for first, rest in zip(firsts, chunks, strict=True)
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; none for a null list."""
        spelled = self.spelled.take(ids.flatten())
        _, offsets, data = spelled.buffers()
        starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        joined = np.frombuffer(offsets, np.int32)[spelled.offset + starts]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(joined), data])


@lru_cache(maxsize=2)
def load(ranks_file: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder of a file, kept by each Python worker."""
    return ByteBpe(ranks_file, pattern)


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, tokens array<int>) of every text of ``docs``; a null or empty text has no tokens.

    Strings of special tokens are ordinary text.  ``ranks_file`` must be
    readable on the executors.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_file, pattern)
        for batch in batches:
            for at, texts in text_lists(batch.column(1)):
                # Encoding makes many small objects but no cycles; looking for cycles would take a fifth of the time.
                gc.disable()
                try:
                    ids = bpe.encode_texts(texts)
                finally:
                    gc.enable()
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, "doc_id bigint, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, tokens) with the bytes that the tokens stand for as ``decoded``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, bpe.decode(part.column(1))], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(rows, "doc_id bigint, tokens array<int>, decoded binary")
