"""Near duplicates by HyperMinHash registers.

1. A document's word shingles are dealt to BUCKETS by their hashes.  Each bucket
   keeps its least hash in two bytes: the number of leading zeros and the next
   MANTISSA_BITS bits.
2. BAND_SIZE registers in a row are a band.  ``least_shared`` tells how many bands
   a document shares with a linked one.  Where fewer occur in any other document,
   it is linked with nothing; else it leaves out its most frequent bands, which are
   those of passages that very many documents hold, and meets others on the rest.
3. Of the documents that meet on a band, the registers estimate the similarity:
   the share of filled buckets that agree, less those that agree by chance as two
   different hashes were cut to the same register.
4. Pairs whose estimate is not clearly too low are verified on the full sets, and
   the links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.shingles import Comparison, Threshold, clusters, linked_groups, passes, set_id, shared_keys, shingle_sets
from crmlens.llm.text_buffers import mix, text_slices
from crmlens.session import checkpoint_root

BUCKETS, BAND_SIZE, MANTISSA_BITS = 256, 4, 10
BANDS = BUCKETS // BAND_SIZE
#: Parts to which the shared bands of a set are dealt where it must meet others on two; linked sets of a
#: few hundred shingles or more share at least one band more than that.
BAND_PARTS = 4
#: Chance at most that two linked documents share fewer bands than expected.
MISSED = 1e-9
#: Standard deviations by which an estimate may miss the true similarity.
MARGIN = 6
#: Bits of a hash that are left when its bucket is taken, as many as a float holds exactly.
REST_BITS = 53


def registers(found: np.ndarray) -> np.ndarray:
    """BUCKETS registers of a set of hashes in ascending order; 0 for an empty bucket."""
    bucket = (found >> np.uint64(64 - 8)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    least = (found[first] << np.uint64(8)) >> np.uint64(64 - REST_BITS)
    zeros = REST_BITS - np.frexp(least.astype(np.float64))[1]
    after = least << (zeros + 1).astype(np.uint64) & np.uint64((1 << REST_BITS) - 1)
    filled = np.zeros(BUCKETS, np.uint16)
    filled[bucket[first]] = (zeros.astype(np.uint64) + np.uint64(1)) << np.uint64(MANTISSA_BITS) | after >> np.uint64(REST_BITS - MANTISSA_BITS)
    return filled


def chance_agreement(size: np.ndarray | float, other: np.ndarray | float) -> np.ndarray | float:
    """Chance that two different hashes, each the least of a bucket, have one register.

    The least hashes of buckets with a and b shingles are near x with densities
    a * exp(-a * x) and b * exp(-b * x).  A register spans on average
    x / (2 * ln 2) / 2 ** MANTISSA_BITS; the integral of the product is a * b / (a + b) ** 2 times that factor.
    """
    return size * other / (size + other) ** 2 / (2 * np.log(2) * 2**MANTISSA_BITS)


def estimates(sketches: np.ndarray, sketch: np.ndarray, sizes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of each of some sets to another, by their registers, and the buckets it rests on."""
    count = lambda found: np.bitwise_count(np.packbits(found, axis=1).view(np.uint64)).sum(axis=1, dtype=np.int64)
    filled = count((sketches | sketch) != 0)
    equal = count((sketches == sketch) & (sketch != 0))
    chance = chance_agreement(sizes.astype(float), float(size))
    return np.clip((equal / filled - chance) / (1 - chance), 0, 1), filled


def _near(sketches: np.ndarray, sketch: np.ndarray, sizes: np.ndarray, size: int, t: Threshold) -> np.ndarray:
    estimate, filled = estimates(sketches, sketch, sizes, size)
    least = t.part / t.whole
    return estimate >= least - MARGIN * np.sqrt(least * (1 - least) / filled)


@lru_cache(maxsize=1 << 16)
def least_shared(size: int, filled: int, t: Threshold) -> int:
    """The least number of bands that a set of a size, with so many bands filled, shares with a linked set.

    A shingle that only one of the sets has changes one band at most.  In large sets
    such shingles are many, but a bucket still agrees if its least hash is shared, with a
    chance of t; then the number of equal bands is below the result with a chance of MISSED.
    """
    certain = filled - size * (t.whole - t.part) // t.part
    empty = np.exp(-size / BUCKETS)
    equal = (empty + (1 - empty) * t.part / t.whole) ** BAND_SIZE - empty**BAND_SIZE
    chances, below = [(1 - equal) ** BANDS], 0
    for k in range(BANDS):
        chances.append(chances[-1] * (BANDS - k) / (k + 1) * equal / (1 - equal))
    while sum(chances[: below + 1]) < MISSED:
        below += 1
    return max(certain, below, 1)


def _band_rows(n: int, lower: bool, t: Threshold, wanted: np.ndarray | None):
    """Rows (key, set_id, need): the filled bands of each set, or those that are wanted, once per task.

    ``need``: the least number of bands that a linked set shares.
    """
    seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in text_slices(batch.column(0), lower):
                keys, of, needs, lengths = [], [], [], []
                for found in shingle_sets(texts, n):
                    if not len(found) or (own := set_id(found)) in seen:
                        continue
                    seen.add(own)
                    bands = registers(found).view(np.uint64)
                    filled = np.flatnonzero(bands)
                    key = mix(bands[filled] ^ seeds[filled]).view(np.int64)
                    need = least_shared(len(found), len(filled), t)
                    key = key if wanted is None else key[passes(wanted, key)]
                    keys.append(key), of.append(own), needs.append(need), lengths.append(len(key))
                if keys:
                    each = lambda values, kind: pa.array(np.repeat(np.array(values, kind), lengths))
                    columns = [pa.array(np.concatenate(keys)), each(of, np.int64), each(needs, np.int32)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "set_id", "need"])

    return rows


def _clusters(texts: DataFrame, n: int, lower: bool, t: Threshold, once: np.ndarray | None = None) -> DataFrame:
    """(set_id, cluster) of the sets that meet on a band which isn't among their most frequent."""
    shared = shared_keys(texts, lambda wanted: _band_rows(n, lower, t, wanted), "key bigint, set_id bigint, need int", once)
    return clusters(shared, ["set_id"], F.lit(BAND_PARTS))


def near_copies(docs: DataFrame, n: int = 5, similarity: tuple[int, int] = (80, 100), lower: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct ``n``-word shingles
    have a Jaccard similarity of at least ``similarity``, a fraction of 0.8 or more;
    ``component_id`` is the smallest doc_id reachable by links, itself included,
    and ``kept`` tells whether it is the document's own.  ``lower`` folds A-Z.  A
    text of fewer than ``n`` words has its whole word sequence as one shingle; a
    null, empty or blank text has none and is linked with nothing.  doc_id must not be null.
    """
    t = Threshold(*similarity)
    if t.part * 5 < t.whole * 4:
        raise ValueError("bands find documents of a similarity of 0.8 or more")
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    groups = linked_groups(docs, lambda texts, once: _clusters(texts, n, lower, t, once), n, lower, t, Comparison(registers, _near))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
