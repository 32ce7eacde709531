"""Relational operators designed for skewed keys.

CRM keys are skewed: a placeholder phone sits on over 1% of contacts, one
automated test deal owns a tenth of the stage history, and a single key may
hold far more at scale.  The operators here therefore avoid windows that put
a whole key in one task:

* :func:`latest_per_key` picks the newest row per key with ``max(struct)``,
  an aggregate that combines partial results map-side, so a hot key costs
  no more than a cold one.
* :func:`rank_within` numbers rows within a key from a range-partitioned sort,
  so one key can span many tasks, then adds per-partition offsets.

Small dimensions carry no broadcast hint: Spark broadcasts them by their size in
bytes and shuffles them if they ever outgrow that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.session import checkpoint_root


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null, non-empty values of a text key column."""
    name = alias or column
    value = F.nullif(F.col(column), F.lit(""))
    return df.select(value.alias(name)).where(F.col(name).isNotNull()).distinct()


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``on`` value occurs in ``keys``.

    A semi join: any number of keys, no duplication, and no keys give no rows.
    """
    return df.join(keys.select(on), on=on, how="left_semi")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as ``keys + payload``.

    ``order`` columns compare left to right, ascending, NULL lowest; put a
    unique column last to make the choice deterministic.  Runs as one
    aggregate with map-side partial results, so hot keys do not skew it.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{p}").alias(p) for p in payload])


def _range_tagged(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition on ``keys + order`` and tag each row with its partition.

    A hot key spreads over as many partitions as its size needs (by default
    the session's shuffle partitions, which AQE sizes to the data).  The
    result is checkpointed to the shared checkpoint folder so the partition
    of every row stays fixed even if executors are lost and work is
    recomputed.
    """
    checkpoint_root(df.sparkSession)
    sort_spec = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    ranged = df.repartitionByRange(num_partitions, *sort_spec) if num_partitions else df.repartitionByRange(*sort_spec)
    return ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def _spanning(per_part: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The (key, partition) rows of keys that occur in more than one partition.

    Rows of a key are contiguous in the range-partitioned order, so only keys
    crossing a partition boundary span several partitions: at most one per
    boundary.  The result therefore has at most about twice as many rows as
    there are partitions, whatever the data size.
    """
    key_cols = [F.col(k) for k in keys]
    parts = F.count(F.lit(1)).over(Window.partitionBy(*key_cols))
    return per_part.withColumn("_parts", parts).where(F.col("_parts") > 1).drop("_parts")


def _join_per_partition(rows: DataFrame, per_part: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a small (keys, _part) -> value table back to the tagged rows.

    The table holds only keys spanning partitions (see :func:`_spanning`):
    at most about two rows per partition boundary, a bound that follows from
    the range partitioning itself rather than from the data.  It is therefore
    broadcast without a counting pass, and the big side is not shuffled.
    """
    renamed = per_part.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_part").alias("_k_part"),
        *[c for c in per_part.columns if c not in set(keys) | {"_part"}],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("_part") == F.col("_k_part")]
    return rows.join(F.broadcast(renamed), on=cond, how="left")


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "rnk",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... numbering the rows of each key by ``order``.

    Equivalent to ``row_number() OVER (PARTITION BY keys ORDER BY order)`` for a
    total ``order``, but a key is never confined to one task:

    1. a range-partitioned sort on ``keys + order`` spreads a hot key over
       several partitions (checkpointed, see :func:`_range_tagged`);
    2. rows are numbered within (key, partition);
    3. a key that spans partitions gets, per partition, the count of its
       rows in earlier partitions as an offset.  Only keys crossing partition
       boundaries need one, so the offset table is bounded by the number of
       partitions and is broadcast; the big side is never shuffled for it.

    With no ``keys`` the rows are numbered globally.
    """
    key_cols = [F.col(k) for k in keys]
    tagged = _range_tagged(df, keys, order, num_partitions)
    local_window = Window.partitionBy(*key_cols, F.col("_part")).orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(local_window))
    per_part = _spanning(tagged.groupBy(*key_cols, F.col("_part")).agg(F.count(F.lit(1)).alias("_n")), keys)
    before = Window.partitionBy(*key_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = _join_per_partition(numbered, offsets, keys)
    offset = F.coalesce(F.col("_offset"), F.lit(0))
    return joined.select(*df.columns, (F.col("_local") + offset).cast("bigint").alias(name))


def suffix_min_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = the minimum of ``value`` over the rows of the same key at
    or after each row in ``order`` (NULLs ignored).

    This answers as-of questions such as "the first order at or after this
    hand-out" without pairing rows.  As in :func:`rank_within`, a hot key
    spans several partitions: each row takes the minimum within its own
    partition and the minimum carried from the key's later partitions.
    """
    key_cols = [F.col(k) for k in keys]
    tagged = _range_tagged(df, keys, order, num_partitions)
    following = Window.partitionBy(*key_cols, F.col("_part")).orderBy(*order).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    local = tagged.withColumn("_local", F.min(value).over(following))
    per_part = _spanning(tagged.groupBy(*key_cols, F.col("_part")).agg(F.min(value).alias("_pmin")), keys)
    later = Window.partitionBy(*key_cols).orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carry = per_part.select(*keys, "_part", F.min("_pmin").over(later).alias("_carry"))
    joined = _join_per_partition(local, carry, keys)
    return joined.select(*df.columns, F.least(F.col("_local"), F.col("_carry")).alias(name))
