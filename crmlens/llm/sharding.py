"""Sharding by histogram sort: shards of nearly equal bytes from ranges of one key.

The splitters, the keys that divide the shards, are found by counting.  Each
round sums the exact bytes below a set of candidate keys over all partitions
and narrows every splitter down to the gap between two candidates, until the
bytes below it are within tolerance of its share.  Only then do the rows move,
once, into ranges of the key that each lie within one shard.

With a hash as the key, a shard is a random sample of the rows, in random order.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.session import checkpoint_root

LOWEST, END = -(1 << 63), (1 << 63) - 1
#: Candidate keys for each splitter and round.
PROBES = 32
#: Rows that one task orders, about, where keys are hashes.
ROWS_IN_RANGE = 250_000


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` (ascending) at or below the key."""
    table = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def position(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(table, keys.to_numpy(), "right").astype(np.int32))

    return position(key)


def _rows_before(counts: list[int], each: int, at: Column) -> Column:
    """Rows in the ranges of the same shard before range ``at``; a shard has ``each`` ranges."""
    sizes = np.array(counts, np.int64).reshape(-1, each)
    table = (np.cumsum(sizes, axis=1) - sizes).ravel()

    @F.pandas_udf("bigint")
    def before(ranges: pd.Series) -> pd.Series:
        return pd.Series(table[ranges.to_numpy()])

    return before(at)


def _count(keys: DataFrame, bounds: list[int]) -> tuple[list[int], list[int]]:
    """Rows and bytes in each range between ``bounds``, with those below the first and from the last on."""
    at = keys.select("_size", _range_of(F.col("_key"), bounds).alias("at")).groupBy("at")
    found = {r["at"]: r for r in at.agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size")).collect()}
    both = [(r["n"], r["size"]) if (r := found.get(i)) else (0, 0) for i in range(len(bounds) + 1)]
    return [n for n, _ in both], [size for _, size in both]


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """``shards`` - 1 ascending keys; the bytes below each are within ``tolerance`` of a shard's
    size from its share, or as near as rows with one key allow."""
    gaps = [(LOWEST, END)] * (shards - 1)
    chosen: list[int | None] = [None] * (shards - 1)
    while None in chosen:
        open_gaps = {gap for gap, done in zip(gaps, chosen, strict=True) if done is None}
        probes = PROBES * (shards - 1) // len(open_gaps)
        bounds = sorted({low + (high - low) * i // (probes + 1) for low, high in open_gaps for i in range(probes + 2)})
        below = list(accumulate(_count(keys, bounds)[1]))
        total = below.pop()
        for i, done in enumerate(chosen):
            if done is not None:
                continue
            share = total * (i + 1) / shards
            at = int(np.searchsorted(below, share, "right"))
            near = [k for k in (at - 1, at) if 0 <= k < len(bounds)]
            best = min(near, key=lambda k: abs(below[k] - share))
            gap = bounds[near[0]], bounds[near[-1]]
            if abs(below[best] - share) <= tolerance * total / shards or gap[1] - gap[0] <= 1:
                chosen[i] = bounds[best]
            gaps[i] = gap
    return sorted(chosen)


def shard_by_bytes(rows: DataFrame, size: Column, key: Column, shards: int, tolerance: float = 0.001) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    ``size`` must be at least 1 and ``key`` a bigint, neither null.  Rows with
    equal keys stay in one shard, so the key should tell rows apart.  An empty
    table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumns({"_size": size, "_key": key}).checkpoint()
    if rows.isEmpty():
        cuts = []
    else:
        cuts = splitters(rows.select("_size", "_key"), shards, tolerance)
    each = max(1, round(rows.count() / shards / ROWS_IN_RANGE))
    edges = [LOWEST, *cuts, END]
    starts = [a + (b - a) * i // each for a, b in zip(edges, edges[1:], strict=False) for i in range(each)]
    counts = _count(rows.select("_size", "_key"), starts)[0][1:]
    own = Window.partitionBy("_range").orderBy("_key", *[c for c in rows.columns if c not in ("_key", "_range")])
    ranged = rows.withColumn("_range", _range_of(F.col("_key"), starts) - 1)
    placed = ranged.withColumn("slot", F.row_number().over(own) - 1 + _rows_before(counts, each, F.col("_range")))
    return placed.withColumn("shard", F.floor(F.col("_range") / each).cast("int")).drop("_size", "_key", "_range")
