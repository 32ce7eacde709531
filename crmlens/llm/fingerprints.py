"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the polynomial hash, modulo a prime, of its
first i characters for every i.  Two spans are equal if their hashes, moved to
the same power, are equal, and the longest common extension of two positions is
found by binary search, as equality of prefixes is monotone.

A fingerprint keeps two kinds of hashes, so that texts can be compared without
them:

* Prefix hashes at positions that grow geometrically, from the front and from
  the back.  A binary search over two fingerprints gives how far the texts agree
  from either end, to within the distance of two positions.
* Hashes of the spans between cuts that the characters around them set.  An edit
  changes only the spans it touches, so what two texts share between edits, or
  in another order, has equal spans.  Each cut has a rank; a long text keeps
  only cuts of a high rank, and so does any text that is compared with it.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crmlens.llm.chunk_memo import text_lists

PRIME, FACTOR = (1 << 31) - 1, 911_382_323
INVERSE = pow(FACTOR, -1, PRIME)
STEPS_IN_DOUBLE = 8
#: A cut of rank r stands at one of 2 ** r positions; a fingerprint keeps the lowest ranks that give no more than MOST_CUTS.
LOWEST_RANK, MOST_CUTS = 5, 256


_powers = {FACTOR: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(n: int, factor: int = FACTOR) -> np.ndarray:
    """factor ** i modulo PRIME for i below n, at least; extended by doubling."""
    while len(_powers[factor]) < n:
        known = _powers[factor]
        _powers[factor] = np.concatenate([known, known * np.uint64(pow(factor, len(known), PRIME)) % np.uint64(PRIME)])
    return _powers[factor]


class PrefixHashes:
    """Hashes of all prefixes of a text, by code points."""

    def __init__(self, text: str | np.ndarray):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) if isinstance(text, str) else text
        self.points = points
        terms = (points.astype(np.uint64) + np.uint64(1)) * powers(len(points))[: len(points)] % np.uint64(PRIME)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(PRIME)])

    def __len__(self) -> int:
        return len(self.points)

    def span(self, start: int, end: int, power: int = 0) -> int:
        """Hash of a span, multiplied by FACTOR ** (start + power)."""
        found = (int(self.prefix[end]) - int(self.prefix[start])) % PRIME
        return found * int(powers(power + 1)[power]) % PRIME

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans of one length are equal (but for a chance of about 2 ** -31)."""
        return self.span(start, start + length, other_start) == other.span(other_start, other_start + length, start)

    def common(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common extension from two positions."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


@lru_cache(maxsize=4096)
def _positions(n: int) -> np.ndarray:
    """Lengths of the prefixes that a fingerprint of n characters keeps; n itself is the last."""
    count = int(np.log2(max(n, 1)) * STEPS_IN_DOUBLE) + 1
    steps = np.floor(2 ** (np.arange(count) / STEPS_IN_DOUBLE)).astype(np.int64)
    return np.append(np.unique(steps[steps < n]), n)


def _cuts(points: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The lowest rank kept, and the positions and ranks of the cuts, each set by the eight characters before it."""
    mixed = points * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    for step in (1, 2, 4):
        mixed = mixed[:-step] * np.uint32(0x85EBCA6B) + mixed[step:]
    mixed ^= mixed >> np.uint32(16)
    mixed *= np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(13)
    at = np.flatnonzero(mixed < np.uint32(1 << (32 - LOWEST_RANK)))
    ranks = 32 - np.frexp(mixed[at].astype(np.float64))[1]
    lowest = LOWEST_RANK
    while np.count_nonzero(ranks >= lowest) > MOST_CUTS:
        lowest += 1
    return lowest, at[ranks >= lowest] + 8, ranks[ranks >= lowest]


def _span_hashes(prefix: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans that end at ``ends``, wherever they stand, from the hashes of the prefixes that end there."""
    starts = np.concatenate([[0], ends[:-1]])
    before = np.concatenate([np.zeros(1, np.uint64), prefix[:-1]])
    return (prefix + np.uint64(PRIME) - before) % np.uint64(PRIME) * powers(int(ends[-1]) + 1, INVERSE)[starts] % np.uint64(PRIME)


def fingerprint(text: str) -> str:
    """Number of characters and lowest rank of a cut; then, in base 64, the kept prefix hashes from
    the front and from the back, and the prefix hash, position and rank of each cut."""
    front = PrefixHashes(text)
    back, at = PrefixHashes(front.points[::-1]), _positions(len(front))
    hashes = np.concatenate([front.prefix[at], back.prefix[at]]).astype("<u4")
    lowest, cuts, ranks = _cuts(front.points)
    inner = np.concatenate([front.prefix[cuts], cuts.astype(np.uint64)]).astype("<u4").tobytes() + ranks.astype(np.uint8).tobytes()
    return f"{len(front)}:{lowest}:{b64encode(hashes.tobytes()).decode()}:{b64encode(inner).decode()}"


class _Fingerprint:
    """A fingerprint read back."""

    def __init__(self, written: str):
        size, lowest, ends, inner = written.split(":")
        self.size, self.lowest, self.at = int(size), int(lowest), _positions(int(size))
        self.ends = np.frombuffer(b64decode(ends), "<u4").reshape(2, -1)
        data = b64decode(inner)
        n = len(data) // 9
        self.prefix, self.cuts = np.frombuffer(data, "<u4", 2 * n).reshape(2, n).astype(np.uint64)
        self.ranks = np.frombuffer(data, np.uint8, n, 8 * n)

    def spans(self, lowest: int) -> Counter[tuple[int, int]]:
        """Hash and length of the spans between cuts of a rank, and how often each occurs."""
        kept = self.ranks >= lowest
        ends = np.append(self.cuts[kept].astype(np.int64), self.size)
        hashes = _span_hashes(np.append(self.prefix[kept], np.uint64(self.ends[0, -1])), ends)
        return Counter(zip(hashes.tolist(), np.diff(ends, prepend=0).tolist(), strict=True))


def _agreed_ends(a: _Fingerprint, b: _Fingerprint) -> int:
    """Characters that agree from the front and from the back, at least."""
    shared = min(len(a.at), len(b.at)) - 1  # all but the whole length stand at the same positions
    agreed = 0
    for x, y in zip(a.ends, b.ends, strict=True):
        low, high = 0, shared
        while low < high:
            middle = (low + high + 1) // 2
            if x[middle - 1] == y[middle - 1]:
                low = middle
            else:
                high = middle - 1
        agreed += int(a.at[low - 1]) if low else 0
    return min(agreed, a.size, b.size)


def _agreed_spans(a: _Fingerprint, b: _Fingerprint) -> int:
    """Characters in spans that both texts have, each counted as often as in both."""
    lowest = max(a.lowest, b.lowest)
    spans, others = a.spans(lowest), b.spans(lowest)
    return sum(span[1] * min(spans[span], others[span]) for span in spans.keys() & others.keys())


def likeness(a: str, b: str) -> float:
    """Share of the longer text that the other has too, 0 to 1; 1 for equal fingerprints.

    The larger of what agrees from both ends and what agrees in spans; either is
    a lower bound, as characters next to an edit are not counted.
    """
    if a == b:
        return 1.0
    one, other = _Fingerprint(a), _Fingerprint(b)
    return max(_agreed_ends(one, other), _agreed_spans(one, other)) / max(one.size, other.size)


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(text) for _, some in text_lists(texts) for text in some], pa.string())


def fingerprint_of(text: Column) -> Column:
    """Fingerprint of a text column; a null text counts as empty."""
    return _fingerprints(text)


def likeness_of(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns; 0 where one is null."""

    @F.pandas_udf("double")
    def each(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) if x and y else 0.0 for x, y in zip(left, right, strict=True)], dtype="float64")

    return each(a, b)


COMPARED = ("fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _compare_series(table: pa.Table) -> pa.Table:
    table = table.sort_by([("last", "ascending"), ("doc_id", "ascending")])
    kept = table.slice(0, table.num_rows - int(table["last"][-1].as_py()))
    own = [fingerprint(text) for text in table["text"].fill_null("").to_pylist()]
    edited = [fingerprint(text) for text in kept["edited"].fill_null("").to_pylist()]
    following = [likeness(a, b) for a, b in zip(own, own[1:], strict=False)] + [None]
    found = own[: len(edited)], edited, list(map(likeness, own, edited)), following[: len(edited)]
    for name, column in zip(COMPARED, found, strict=True):
        kept = kept.append_column(name, pa.array(column, pa.string() if name.endswith("fingerprint") else pa.float64()))
    return kept.drop_columns(["series", "text", "edited", "last"])


def compare_series(rows: DataFrame) -> DataFrame:
    """Each document of a series beside an edited text and the next document of the series.

    ``rows``: series, doc_id, text, edited, last, and columns that stay as they are
    unless they have the name of a new one.  Null texts count as empty.  A row that is
    ``last`` ends its series whatever its doc_id, and is only compared with.  A series is
    one group, so keep them short; every text gets its fingerprint once.

    New columns: fingerprint, edited_fingerprint, near_edited and near_next, the likeness
    of the fingerprint to the edited text's and to the next document's (null if there is none).
    """
    rows = rows.drop(*COMPARED)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("series", "text", "edited", "last").schema]
    schema = ", ".join([*fields, "fingerprint string, edited_fingerprint string, near_edited double, near_next double"])
    return rows.groupBy("series").applyInArrow(_compare_series, schema)
