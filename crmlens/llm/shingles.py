"""What the near-duplicate joins share: shingle sets, keys that sets have in common, and exact links.

A join reduces each text to the set of hashes of its word shingles, lets sets meet
on keys of its own kind, and gets the exact links between the sets that met:

* Texts with equal sets share one ``set_id`` and are compared once.
* How many sets have a key is counted in each task first, so a key that a large part
  of all sets have is no large task.  Almost all keys are those of one set alone; they
  are shuffled as packed lists without their sets, and only once for texts with equal sets.
* Sets that met, directly or through others, form a cluster.  If it is large, its sets
  must meet again on two keys, so common passages don't chain a growing part of the
  corpus.  A cluster is dealt to
  tiles of bounded size, and one of its sets, the lead, to all of them.  Whatever
  is connected to the lead inside its tile needs no further comparison with others
  that are.  Only the sets apart from the lead are compared with the whole cluster,
  so a large group of near copies costs about what it holds, not its square.
* No link is returned between sets that others already connect.

The links are exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.llm.text_buffers import TextSlice, mix, ngram_hashes, text_slices
from crmlens.operators.components import connected_components
from crmlens.session import SMALL_BATCHES, spark_settings

#: Shingles in one tile of a cluster, counting each set as this many more.
TILE_SIZE, SET_COST = 500_000, 250
#: Sets of a cluster that is left as it is though they may have met on single keys only.
CLUSTER_SETS = 500
#: Size of the filters that tell which documents or keys are looked at again.  A filter that is too small for
#: a corpus lets more pass; what follows is exact in any case.
FILTER_BITS = 1 << 25
#: Keys that a task counts before it hands them on.
KEYS_AT_ONCE = 1 << 19
#: Spark's settings for the many actions of a join: shuffle files go when their action ends, not when the driver
#: happens to collect its garbage, and whole texts reach Python in batches of bounded size.
WHILE_GROUPING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"} | SMALL_BATCHES


ArrowRows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Threshold(NamedTuple):
    """Least Jaccard similarity of linked sets, as a fraction."""

    part: int
    whole: int


class Comparison(NamedTuple):
    """A quick test before two sets are compared: sketches of sets, and which of some sketches may be linked to one."""

    sketch: Callable[[np.ndarray], np.ndarray]
    near: Callable[[np.ndarray, np.ndarray, np.ndarray, int, Threshold], np.ndarray]


def shingle_sets(texts: TextSlice, n: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingle hashes in ascending order."""
    starts, ends = texts.words()
    words = texts.span_hashes(starts, ends)
    bounds = texts.bounds(starts)
    grams = ngram_hashes(words, n)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= n:
            found = np.sort(grams[first : last - n + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield ngram_hashes(words[first:last], last - first) if last > first else grams[:0]


def set_id(found: np.ndarray) -> int:
    return int(mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def set_table(docs: DataFrame, n: int, lower: bool) -> DataFrame:
    """(doc_id, n_shingles, set_id) per row of ``docs`` (doc_id, text); the id of an empty set is null."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for texts in text_slices(batch.column(1), lower):
                for found in shingle_sets(texts, n):
                    sizes.append(len(found))
                    ids.append(set_id(found) if len(found) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(rows, "doc_id bigint, n_shingles bigint, set_id bigint")


def bit_filter(values: DataFrame, column: str) -> np.ndarray:
    """FILTER_BITS bits, of which those of the values in a bigint column are set."""
    word, bit = f"shiftright(pmod({column}, {FILTER_BITS}), 6)", f"cast(pmod({column}, {FILTER_BITS}) % 64 AS int)"
    found = np.zeros(FILTER_BITS // 64, np.int64)
    words = values.groupBy(F.expr(word).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits")).toArrow()
    found[words["at"].to_numpy()] = words["bits"].to_numpy()
    return found


def passes(wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values (int64) may be among those of a filter."""
    bit = values % FILTER_BITS
    return (wanted[bit >> 6] >> (bit & 63)) & 1 == 1


def _chosen(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch (doc_id, ...) whose ids may be among those of a filter."""
    return batch.filter(pa.array(passes(wanted, batch.column(0).to_numpy(zero_copy_only=False))))


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first, dtype=counts.dtype)


def repeated_keys(texts: DataFrame, rows: ArrowRows) -> DataFrame:
    """(key, n) of the keys that ``rows`` gives more than once for ``texts``, and how often.

    Ranges of keys are the groups, a few for each shuffle partition.
    """
    n_parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys, counts = _counted(keys, np.ones(len(keys), np.int32))
        part = ((keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        offsets = pa.array(np.append(first, len(keys)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (keys.view(np.int64), counts)]
        return pa.RecordBatch.from_arrays([pa.array(part[first]), *lists], ["part", "keys", "counts"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in rows(batches):
            if batch.num_rows:
                held.append(batch.column("key").to_numpy().view(np.uint64))
            if sum(map(len, held)) >= KEYS_AT_ONCE:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def repeated(part: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([c.flatten().to_numpy() for c in part[name].chunks]) for name in ("keys", "counts"))
        keys, counts = _counted(keys, counts.astype(np.int64))
        return pa.table({"key": keys[counts > 1], "n": counts[counts > 1]})

    packed = texts.mapInArrow(parts, "part int, keys array<bigint>, counts array<int>")
    return packed.groupBy("part").applyInArrow(repeated, "key bigint, n bigint")


def shared_keys(texts: DataFrame, rows: Callable[[np.ndarray | None], ArrowRows], schema: str, once: np.ndarray | None) -> DataFrame:
    """The rows (key, set_id, ...) whose key several sets have, with ``n``, how many have it.

    ``rows`` gives them for batches of texts, all or those that pass a filter of keys.  With ``once``,
    a filter of doc_ids with one document per set, ``texts`` has the columns (doc_id, text), else (text).
    """

    def of_one_document(found: ArrowRows) -> ArrowRows:
        if once is None:
            return found
        return lambda batches: found(_chosen(batch, once).select(["text"]) for batch in batches)

    counts = repeated_keys(texts, of_one_document(rows(None))).checkpoint()
    return texts.mapInArrow(of_one_document(rows(bit_filter(counts, "key"))), schema).join(counts, "key")


def _meeting(met: DataFrame) -> DataFrame:
    """(set_id, cluster) of the sets that meet on a key, from rows (set_id, key)."""
    met = met.select("set_id", "key").checkpoint()
    hubs = met.groupBy("key").agg(F.min("set_id").alias("hub"))
    joined = connected_components(met.join(hubs, "key"), "set_id", "hub")
    return joined.select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def clusters(shared: DataFrame, own: list[str], parts: Column) -> DataFrame:
    """(set_id, cluster) of the sets that may be linked, from rows (key, n, need, and ``own``: set_id, ...) of shared keys.

    A set shares ``need`` keys or more with a linked one, so they meet even if each leaves
    out its ``need - 1`` most frequent keys.  In a large corpus such single keys chain
    very many sets that have little in common.  The sets of a large cluster therefore meet
    again, on two keys: of more than ``parts`` shared keys, dealt to as many parts, two are
    in one part.  Sets that need no more than that still meet on single keys among themselves.
    """
    each = Window.partitionBy(*own)
    ranked = shared.repartition(*own).distinct().withColumns(
        {"n_shared": F.count(F.lit(1)).over(each), "nth": F.row_number().over(each.orderBy("n", "key")), "parts": parts}
    )
    beyond = F.expr("nth - (n_shared - need + 1)")
    ranked = ranked.select(*own, "key", "parts", (F.col("need") <= F.col("parts")).alias("few"), beyond.alias("beyond"))
    ranked = ranked.where("few OR beyond <= parts").checkpoint()
    found = _meeting(ranked.where("beyond <= 0"))
    large = found.groupBy("cluster").count().where(F.col("count") > CLUSTER_SETS).select("cluster")
    again = ranked.join(found.join(large, "cluster").select("set_id"), "set_id").checkpoint()
    if again.isEmpty():
        return found
    return found.join(large, "cluster", "left_anti").select("set_id", "cluster").unionByName(_meeting_twice(again, own))


def _meeting_twice(ranked: DataFrame, own: list[str]) -> DataFrame:
    """(set_id, cluster) of the sets that meet on two keys of one part, or on single ones if they need few.

    All pairs of keys would be very many rows for a group of near copies, which share most
    keys.  So sets meet on keys that follow each other first, which joins near copies, and
    on all pairs only of those keys that sets in different groups have.
    """

    def in_parts(rows: DataFrame, *of: str) -> DataFrame:
        return rows.groupBy(*own, *of, F.pmod("key", "parts")).agg(F.sort_array(F.collect_list("key")).alias("keys"))

    following = F.expr("transform(slice(keys, 2, size(keys)), (b, i) -> xxhash64(keys[i], b))")
    met = in_parts(ranked).select("set_id", F.explode(following).alias("key"))
    near = _meeting(met.unionByName(ranked.where("few AND beyond <= 0").select("set_id", "key")))
    grouped = ranked.join(near, "set_id", "left").withColumn("group", F.coalesce("cluster", "set_id")).checkpoint()

    across = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    lists = in_parts(grouped.join(across.select("key"), "key", "left_semi"), "group").select("group", "keys").distinct()
    pairs = F.expr("flatten(transform(keys, (a, i) -> transform(slice(keys, i + 2, size(keys)), b -> xxhash64(a, b))))")
    wider = _meeting(lists.select(F.col("group").alias("set_id"), F.explode(pairs).alias("key")).distinct())
    wider = wider.select(F.col("set_id").alias("group"), F.col("cluster").alias("wider"))
    joined = grouped.select("set_id", "group", "cluster").distinct().join(wider, "group", "left")
    return joined.select("set_id", F.coalesce("wider", "cluster").alias("cluster")).where("cluster IS NOT NULL")


def _sets_of(docs: DataFrame, chosen: DataFrame, n: int, lower: bool) -> DataFrame:
    """(doc_id, set_id, shingles) of the documents whose ids are in ``chosen``, and of a few others."""
    wanted = bit_filter(chosen, "doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, at = _chosen(batch, wanted), 0
            for texts in text_slices(batch.column(1), lower):
                sets = list(shingle_sets(texts, n))
                ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(sets)), ids, shingles], ["doc_id", "set_id", "shingles"])
                at += len(sets)

    return docs.mapInArrow(rows, "doc_id bigint, set_id bigint, shingles array<bigint>")


def tile_links(
    docs: np.ndarray, tiles: np.ndarray, sets: list[np.ndarray], t: Threshold, quick: Comparison
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect the linked sets of two tiles, or of one tile with itself, and the group of each set."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    docs, tiles, sets = docs[order], tiles[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([quick.sketch(s) for s in sets])
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    places, marked = np.split(places, np.cumsum(sizes)[:-1]), np.zeros(len(places), bool)
    group, across, links = np.arange(len(sets)), tiles.min() != tiles.max(), []
    for i in range(1, len(sets)):
        low = int(np.searchsorted(sizes[:i], -(-sizes[i] * t.part // t.whole)))
        near = quick.near(sketches[low:i], sketches[i], sizes[low:i], sizes[i], t)
        if across:
            near &= tiles[low:i] != tiles[i]
        marked[places[i]] = True
        for j in (np.flatnonzero(near) + low).tolist():
            if group[i] == group[j]:
                continue
            common = int(np.count_nonzero(marked[places[j]]))
            if common * t.whole >= t.part * (len(sets[i]) + len(sets[j]) - common):
                links.append((int(docs[i]), int(docs[j])))
                group[group == group[i]] = group[j]
        marked[places[i]] = False
    found = np.empty_like(group)
    found[order] = group
    return links, found


def _link_tiles(t: Threshold, quick: Comparison):
    """Rows (a, b) of links; and (a, null) for each set of a tile that isn't connected to the lead of its cluster."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = table["shingles"].chunk(0)
        values, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        docs, lead = table["doc_id"].to_numpy(), table["lead"][0].as_py()
        links, group = tile_links(docs, table["tile"].to_numpy(), sets, t, quick)
        if lead is not None:
            links += [(doc, None) for doc in docs[group != group[docs == lead]].tolist()]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return link


def connecting_links(docs: DataFrame, members: DataFrame, n: int, lower: bool, t: Threshold, quick: Comparison) -> DataFrame:
    """Links (a, b: doc_id) that connect all linked sets of each cluster.

    ``members``: (doc_id, set_id, n, cluster), one document per set.
    """
    weight, spread = F.col("n") + SET_COST, F.xxhash64("doc_id")
    place = ["cluster", "low", "high"]

    def linked(dealt: DataFrame) -> DataFrame:
        rows = dealt.select("doc_id", "set_id", "tile", "lead", *place).join(_sets_of(docs, dealt, n, lower), ["doc_id", "set_id"])
        return rows.groupBy(*place).applyInArrow(_link_tiles(t, quick), "a bigint, b bigint").checkpoint()

    sizes = members.groupBy("cluster").agg(F.ceil(F.sum(weight) / TILE_SIZE).alias("n_tiles"), F.min("doc_id").alias("lead"))
    own = F.array(F.pmod(spread, F.col("n_tiles")))
    tiles = F.when(F.col("doc_id") == F.col("lead"), F.sequence(F.lit(0).cast("bigint"), F.col("n_tiles") - 1)).otherwise(own)
    in_tiles = members.join(sizes, "cluster").withColumn("tile", F.explode(tiles))
    lead = F.when(F.col("n_tiles") > 1, F.col("lead"))
    links = linked(in_tiles.withColumns({"low": F.col("tile"), "high": F.col("tile"), "lead": lead}))

    apart = links.where("b IS NULL").select(F.col("a").alias("doc_id"), F.lit(True).alias("apart"))
    links = links.where("b IS NOT NULL")
    if apart.isEmpty():
        return links
    marked = members.join(apart, "doc_id", "left").withColumn("apart", F.coalesce("apart", F.lit(False)))
    count = lambda which: F.ceil(F.sum(F.when(which, weight).otherwise(0)) / TILE_SIZE)
    sizes = marked.groupBy("cluster").agg(count(F.col("apart")).alias("n_apart"), count(~F.col("apart")).alias("n_others"))
    tile = F.when(F.col("apart"), F.pmod(spread, F.col("n_apart"))).otherwise(F.col("n_apart") + F.pmod(spread, F.col("n_others")))
    partners = F.when(F.col("apart"), F.col("n_apart") + F.col("n_others")).otherwise(F.col("n_apart"))
    dealt = (
        marked.join(sizes.where("n_apart > 0"), "cluster")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), partners - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other"), "lead": F.lit(None).cast("bigint")})
    )
    return links.unionByName(linked(dealt))


def linked_groups(docs: DataFrame, clustered: Callable[[DataFrame, np.ndarray], DataFrame], n: int, lower: bool, t: Threshold, quick: Comparison) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    ``clustered`` gives (set_id, cluster) of the sets that may be linked, from ``docs`` and a filter of
    doc_ids that one document of each set passes.
    """
    with spark_settings(docs.sparkSession, WHILE_GROUPING):
        sets = set_table(docs, n, lower).checkpoint()
        copies = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
        members = clustered(docs, bit_filter(copies, "doc_id")).join(copies, "set_id").checkpoint()
        groups = connected_components(connecting_links(docs, members, n, lower, t, quick), "a", "b")
    component = F.coalesce("component", "doc_id")
    named = copies.join(groups, F.col("doc_id") == F.col("node"), "left").select("set_id", component.alias("component"))
    return sets.join(named, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
