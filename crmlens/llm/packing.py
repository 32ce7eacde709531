"""Packing tokenised documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut; every other one stays whole.  Which
pieces share a sequence depends on their lengths only, and there are no more
different lengths than tokens in a sequence.  So the packing is solved on the
count of pieces per length, whatever the number of documents, in two steps:

* Reduction: a length whose best partner fills the sequence exactly, or beside
  which nothing or only one more piece can fit, has a set of pieces that no
  other choice can beat (Martello and Toth's dominance).  These sets are fixed
  and leave the instance.
* Best fit, longest first, for the rest.

The solution is a list of patterns, each with the number of sequences that
follow it.  Pieces of one length are numbered and take the places of their
length in that order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.llm.chunk_memo import text_lists
from crmlens.llm.tokenizer_files import load
from crmlens.session import SMALL_BATCHES, checkpoint_root, spark_settings

#: Pieces of one length are numbered in this many groups side by side.
NUMBERING_GROUPS = 1024
PIECES = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Per piece: doc_id, piece, start, length and its token ids (``tokens``: 32-bit, little-endian).

    A document is its text's ids and then ``end_id``, so a null or empty text has one token.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_file)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at, texts in text_lists(batch.column(1)):
                found = []
                for doc_id, tokens in zip(ids[at : at + len(texts)], tokenizer.encode(texts), strict=True):
                    data, size = tokens.astype("<i4").tobytes() + end_id.to_bytes(4, "little"), len(tokens) + 1
                    for piece, start in enumerate(range(0, size, capacity)):
                        length = min(capacity, size - start)
                        found.append((doc_id, piece, start, length, data[4 * start : 4 * (start + length)]))
                columns = list(zip(*found, strict=True))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, PIECES)


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fix dominating sets and take them out of ``counts``; returns (number of sequences, lengths)."""
    fixed = []
    lengths = sorted(counts)

    def fix(times: int, *chosen: int) -> None:
        fixed.append((times, chosen))
        for length in chosen:
            counts[length] -= times
            if not counts[length]:
                del counts[length]
                lengths.pop(bisect_left(lengths, length))

    def two_fit_beside(size: int) -> bool:
        """Whether the two shortest other pieces fit into a sequence with one of ``size``."""
        others = [x for x in lengths[:3] for _ in range(min(2, counts[x] - (x == size)))]
        return len(others) >= 2 and size + others[0] + others[1] <= capacity

    for size in sorted(counts, reverse=True):
        while counts.get(size):
            at = bisect_left(lengths, capacity - size + 1) - 1
            if at >= 0 and lengths[at] == size and counts[size] == 1:
                at -= 1
            if at < 0:
                fix(counts[size], size)
                continue
            partner = lengths[at]  # the longest piece that fits beside
            if size + partner < capacity and two_fit_beside(size):
                break
            fix(counts[size] // 2 if partner == size else min(counts[size], counts[partner]), size, partner)
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit of the longest pieces first; equal sequences are filled together."""
    open_at: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    rooms: list[int] = []

    def put(times: int, lengths: tuple[int, ...], room: int) -> None:
        if times:
            if not open_at[room]:
                insort(rooms, room)
            open_at[room].append((times, lengths))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, lengths = open_at[room].pop()
                if not open_at[room]:
                    rooms.pop(at)
            else:
                room, times, lengths = capacity, left, ()
            each = room // size  # a sequence just used is the fullest that still has room
            full = min(times, left // each)
            put(full, lengths + (size,) * each, room - each * size)
            left -= full * each
            if full < times:
                some = min(left, each)
                put(int(some > 0), lengths + (size,) * some, room - some * size)
                left -= some
                if lengths:
                    put(times - full - int(some > 0), lengths, room)
    return [x for group in open_at.values() for x in group]


def places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, number, sequence, offset): from that number on, pieces of a length go to
    that sequence and the following ones, until the next row."""
    counts = dict(counts)
    patterns = reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)
    used, sequence, rows = defaultdict(int), 0, []
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Needs doc_id, piece and length (1 to ``capacity``); other columns are kept.
    No sequence is longer than ``capacity`` and the pieces in it leave no gap.
    """
    checkpoint_root(pieces.sparkSession)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int")
    with spark_settings(pieces.sparkSession, SMALL_BATCHES):
        pieces = pieces.withColumn("_group", group).checkpoint()
    sizes = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(counts, capacity)
    keys = table[:, 0] * (1 << 40) + table[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, number):
        import pandas as pd

        at = np.searchsorted(keys, length.to_numpy() * (1 << 40) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + number.to_numpy() - table[at, 1], "offset": table[at, 3]})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("_number", F.row_number().over(own) - 1).join(starts, ["length", "_group"])
    placed = numbered.withColumn("_place", place("length", F.col("_number") + F.col("_before")))
    kept = [c for c in pieces.columns if c != "_group"]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token sequences: sequence_id, tokens (binary, as in the pieces) and n_tokens.

    A sequence gathers at most its capacity in tokens.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    tokens = F.expr("aggregate(parts, X'', (all, p) -> concat(all, p.tokens))")
    return joined.select("sequence_id", tokens.alias("tokens")).withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("bigint"))
