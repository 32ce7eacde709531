"""Groups of words that differ by one letter, such as a rare misspelling and its usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  They are found by pivotal bigrams:

* The bigrams of a word are ordered from rare to frequent over all words.  Its
  *prefix* is the three rarest; its *pivots* are two of them that don't overlap,
  chosen by dynamic programming to be the rarest together.
* One edit touches only one pivot, so the other one stands in the near word.  Of
  two near words, the one whose prefix ends at the rarer bigram has a pivot in the
  other's prefix.  So each word's pivots meet all prefixes, and no pair is lost.
* The edit lies before or after the pivot that is left, so the words agree from the
  pivot on to one end.  Pivots and prefixes therefore join on the bigram with all that
  lies beyond it on one side, which also fixes its position, and on the length of the
  word, which an edit changes by one at most.  What meets is verified.

There are at most LETTERS ** 2 bigrams; their counts are the only table that reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.session import checkpoint_root

WORD = "[a-zÀ-ÿ]+"
LETTERS = 26 + 0x40
SHORTEST, RAREST = 6, 5
#: How many times as frequent as a word its usual form is, at least.
FORM_RATIO = 5
PREFIX_SIZE = 3


def count_words(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """(word, n) of the runs of letters in ``docs.text``, A-Z in lower case, that are long and frequent enough.

    A null text has no words.
    """
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= rarest)


def disjoint_pair(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of two bigrams that don't overlap and have the lowest total count.

    ``grams``: (position, count) by position, three at least.
    """
    rarest = [grams[0]]  # the rarest up to each bigram
    for gram in grams[1:]:
        rarest.append(min(rarest[-1], gram, key=lambda g: g[1]))
    best, ended = None, -1  # bigrams up to ``ended`` end before the current one
    for at, count in grams:
        while grams[ended + 1][0] <= at - 2:
            ended += 1
        if ended >= 0 and (best is None or rarest[ended][1] + count < best[0]):
            best = rarest[ended][1] + count, rarest[ended][0], at
    return best[1:]


def prefix_grams(word: str, counts: dict[str, int]) -> list[tuple[str, int, bool]]:
    """(bigram, position, whether it is a pivot) of a word's prefix.

    A bigram that occurs again is taken each time, so the prefix may be longer.
    """
    grams = [(counts[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1)]
    last = sorted(grams)[PREFIX_SIZE - 1][:2]
    prefix = [gram for gram in grams if gram[:2] <= last]
    pivots = disjoint_pair([(at, count) for count, _, at in prefix])
    return [(gram, at, at in pivots) for _, gram, at in prefix]


def _prefix_rows(counts: dict[str, int]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (word, n, len(word), side, pivot)
                for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for _, at, pivot in prefix_grams(word, counts)
                for side in (f"{word[: at + 2]}-", f"-{word[at:]}")
            ]
            if found:
                kinds = pa.string(), pa.int64(), pa.int32(), pa.string(), pa.bool_()
                columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "size", "side", "pivot"])

    return rows


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two of ``words`` (word, n) that are near, in both directions.

    The words are distinct and have PREFIX_SIZE + 1 letters at least.
    """
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2))))
    counts = {r.gram: r.n for r in words.select(gram.alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}
    prefixes = words.select("word", "n").mapInArrow(_prefix_rows(counts), "word string, n bigint, size int, side string, pivot boolean")
    sizes = F.explode(F.array(F.col("size") - 1, F.col("size"), F.col("size") + 1))
    pivots = prefixes.where("pivot").select(F.col("word").alias("near"), F.col("n").alias("near_n"), "side", sizes.alias("size"))
    met = prefixes.drop("pivot").join(pivots, ["side", "size"]).where(F.levenshtein("word", "near", 1) == 1)
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), back))
    return met.select(both.alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends, for every word that has a form.

    Every round doubles the steps followed.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(further, "root", "left").checkpoint()
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per row of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of equals, the first by code points)
    if it is FORM_RATIO times as frequent as the word, else null, as is ``form_n``,
    its count.  ``root`` is where following the forms ends: the word itself if it has none.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    found = found.checkpoint()
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
