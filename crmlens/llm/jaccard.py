"""Groups of near-duplicate documents by the Jaccard similarity of word shingles.

An exact similarity join over parity sketches:

1. Each document becomes the set of hashes of its word shingles.  Documents
   with equal sets share one ``set_id`` and are compared once.
2. Sets of similar size (a *size band*) are sketched alike: a hash deals the
   shingles to the blocks of the sketch, and each shingle is XORed into its
   block.  One differing shingle changes one block at most, so the number of
   differing blocks is a lower bound of the symmetric difference.
3. A set of ``n`` shingles can differ from a linked set in at most
   ``d = n * (1 - t) / t`` shingles, so of ``k`` blocks at least ``k - d`` are
   equal (pigeonhole).  A set with fewer blocks that occur anywhere else is
   linked with nothing, which settles almost all documents.  The others meet
   on their ``d + 1`` rarest blocks; a passage that very many documents share
   makes frequent blocks, which are the ones left out.
4. Sets that meet, directly or through others, form a cluster, in which the
   Hamming distance of bit sketches (again a lower bound of the symmetric
   difference) tells which sets are compared in full.
5. The links' connected components are the groups.

The result is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.shingles import Comparison, Threshold, clusters, linked_groups, passes, set_id, shared_keys, shingle_sets
from crmlens.llm.text_buffers import mix, text_slices
from crmlens.session import checkpoint_root

#: Upper size of a band over its lower size, at least.
BAND_RATIO = 1.5
#: Blocks of a sketch over the number that may differ.
SLACK = 1.25
#: In sketches of up to this many blocks, the shingles of a set may all fall into so few that none is left to
#: meet on.  There, empty blocks count too, for every set.
SMALL_SKETCH = 16
SKETCH_BITS = 2048


def _largest_difference(n: int, t: Threshold) -> int:
    return n * (t.whole - t.part) // t.part


def _band_ratio(t: Threshold) -> float:
    return max(BAND_RATIO, t.whole / t.part)  # so that linked sets are at most one band apart


def _bands(n: int, t: Threshold) -> list[tuple[int, int]]:
    """The bands in which a set of n shingles is compared, each with its number of blocks.

    A band holds sizes up to ``high``, and those that a set of that size can be linked with.
    """
    ratio = _band_ratio(t)
    own = int(np.ceil(np.log(n) / np.log(ratio) - 1e-9))
    found = []
    for band in (own, own - 1):
        high = int(ratio**band + 1e-9)
        if band >= 0 and (band == own or n * t.part <= high * t.whole):
            found.append((band, int(np.ceil(SLACK * (_largest_difference(high * t.whole // t.part + 1, t) + 1)))))
    return found


def _block_rows(n: int, lower: bool, t: Threshold, wanted: np.ndarray | None):
    """Rows (key: block, set_id, band, need): the sketch blocks of each set, or those that are wanted, once per task.

    ``need``: the least number of its blocks that a linked set shares.  Empty blocks are rows of small sketches only.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in text_slices(batch.column(0), lower):
                blocks, of, bands, needs, lengths = [], [], [], [], []
                for found in shingle_sets(texts, n):
                    if not len(found) or (own := set_id(found)) in seen:
                        continue
                    seen.add(own)
                    differ = _largest_difference(len(found), t)
                    for band, k in _bands(len(found), t):
                        at = ((found >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)  # ascending, as the hashes are
                        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                        value, index = np.bitwise_xor.reduceat(mix(found), first), at[first]
                        need = len(first) - differ
                        if k <= SMALL_SKETCH or need < 1:  # in large sketches so few are filled by a chance of about 1e-8
                            index = np.arange(k, dtype=np.uint64)
                            value, filled = np.zeros(k, np.uint64), value
                            value[at[first].astype(np.int64)] = filled
                            need = k - differ
                        blocks.append(mix(value + mix(index * np.uint64(64) + np.uint64(band))))
                        of.append(own), bands.append(band), needs.append(need), lengths.append(len(value))
                if blocks:
                    keys, counts = np.concatenate(blocks).view(np.int64), np.array(lengths)
                    kept = np.ones(len(keys), bool) if wanted is None else passes(wanted, keys)
                    each = lambda values, kind: pa.array(np.repeat(np.array(values, kind), counts)[kept])
                    columns = [pa.array(keys[kept]), each(of, np.int64), each(bands, np.int16), each(needs, np.int32)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "set_id", "band", "need"])

    return rows


def _sketch(found: np.ndarray) -> np.ndarray:
    """Bits with the parity of the number of shingles dealt to each."""
    odd = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _near(sketches: np.ndarray, sketch: np.ndarray, sizes: np.ndarray, size: int, t: Threshold) -> np.ndarray:
    far = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
    return far * (t.part + t.whole) <= (sizes + size) * (t.whole - t.part)


def _clusters(texts: DataFrame, n: int, lower: bool, t: Threshold, once: np.ndarray | None = None) -> DataFrame:
    """(set_id, cluster) of the sets that meet on blocks a linked pair could share."""
    schema = "key bigint, set_id bigint, band smallint, need int"
    shared = shared_keys(texts, lambda wanted: _block_rows(n, lower, t, wanted), schema, once)
    # About one part for each ten blocks of a sketch; a linked set shares a sixth of them or more.
    parts = F.floor(F.pow(F.lit(_band_ratio(t)), "band") * ((t.whole - t.part) / (8 * t.part)))
    return clusters(shared, ["set_id", "band"], F.greatest(parts, F.lit(1)))


def near_duplicate_groups(
    docs: DataFrame, n: int = 5, similarity: tuple[int, int] = (80, 100), lower: bool = True
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when their sets of distinct ``n``-word shingles
    have a Jaccard similarity of at least ``similarity`` (a fraction);
    ``component_id`` is the smallest doc_id reachable by links, itself
    included.  ``lower`` folds A-Z.  A text of fewer than ``n`` words has its
    whole word sequence as one shingle; a null, empty or blank text has none
    and is linked with nothing.  doc_id must not be null.
    """
    checkpoint_root(docs.sparkSession)
    docs, t = docs.select(F.col("doc_id").cast("bigint"), "text"), Threshold(*similarity)
    return linked_groups(docs, lambda texts, once: _clusters(texts, n, lower, t, once), n, lower, t, Comparison(_sketch, _near))
