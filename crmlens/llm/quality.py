"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (the set of rules that reject) is only
a bit mask: applying another version, or asking what a rule alone removes,
reads the ledger and never the texts again.

A null or empty text has no words: all measurements are 0, and it fails
``few_words``.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crmlens.llm.text_buffers import SEPARATOR, TextSlice, ngram_hashes, text_slices

REPEAT_WINDOW = 8
MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
    "n_beyond_ascii",
)

#: Rule name -> SQL condition under which a document fails.  The position is the
#: rule's bit, so new rules go to the end.  Letters are A-Z and a-z, so capitals
#: tell nothing about a text that is mostly in another script.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 40 * n_lines",
    "capitals": "n_letters >= 20 AND n_letters >= n_beyond_ascii AND 100 * n_capitals > 40 * n_letters",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Policy version -> the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[ord("\n")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_LETTER = _CAPITAL.copy()
_LETTER[ord("a") : ord("z") + 1] = True
_BEYOND_ASCII = np.zeros(256, bool)
_BEYOND_ASCII[0xC0:] = True  # first bytes of characters
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False  # continuation bytes start no character


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags of each text; ``bounds`` are the texts' positions in ``flags``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])


def _earlier_equal(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an equal value of the same owner comes earlier; whether one comes at all."""
    keys = values ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, any_equal = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_equal[order[1:]] = same
    any_equal[order[:-1]] |= same
    return earlier, any_equal


def measure(texts: TextSlice) -> dict[str, np.ndarray]:
    """The measurements of each text of a slice."""
    starts, ends = texts.words()
    words = texts.bounds(starts)
    n_words = np.diff(words)
    owner = np.repeat(np.arange(len(texts)), n_words)

    windows = ngram_hashes(texts.span_hashes(starts, ends), REPEAT_WINDOW)
    whole = owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    _, repeated = _earlier_equal(windows[at], owner[at])
    cover = np.zeros(len(starts) + 1, np.int64)
    cover[at[repeated]] += 1
    cover[at[repeated] + REPEAT_WINDOW] -= 1
    in_repeat = np.cumsum(cover)[:-1] > 0

    line_starts, line_ends = texts.spans(_NEWLINE)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    lines = texts.bounds(line_starts)
    line_owner = np.repeat(np.arange(len(texts)), np.diff(lines))
    duplicate, _ = _earlier_equal(texts.span_hashes(line_starts, line_ends), line_owner)

    data, bytes_at = texts.data, texts.offsets
    return {
        "n_words": n_words,
        "word_chars": _per_text(_CHARACTER[data] & ~SEPARATOR[data], bytes_at),
        "n_symbols": _per_text(_SYMBOL[data], bytes_at),
        "n_dup_lines": _per_text(duplicate, lines),
        "n_repeat_words": _per_text(in_repeat, words),
        "n_lines": np.diff(lines),
        "n_letters": _per_text(_LETTER[data], bytes_at),
        "n_capitals": _per_text(_CAPITAL[data], bytes_at),
        "n_beyond_ascii": _per_text(_BEYOND_ASCII[data], bytes_at),
    }


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASUREMENTS]))
def measurements(text: pa.Array) -> pa.Array:
    """The measurements of a text column as one struct."""
    parts = [measure(texts) for texts in text_slices(text)]
    columns = [np.concatenate([p[m] for p in parts] or [[]]).astype(np.int64) for m in MEASUREMENTS]
    return pa.StructArray.from_arrays(list(map(pa.array, columns)), list(MEASUREMENTS))


def failed_rules(rules: Mapping[str, str] = RULES) -> Column:
    """Bits of the rules that a row with the measurements fails."""
    failed = F.lit(0)
    for i, condition in enumerate(rules.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)))
    return failed.cast("bigint")


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per document: doc_id, the measurements, and ``failed`` with bit i set if rule i fails.

    ``docs`` needs doc_id and text; other columns are ignored.  One row per
    input row, whatever repeats.
    """
    measured = docs.select("doc_id", measurements("text").alias("m")).select("doc_id", "m.*")
    return measured.withColumn("failed", failed_rules(rules))


def keep_good(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that pass a policy, with all their columns as they are."""
    rows = docs.select(F.struct("*").alias("doc"), measurements("text").alias("m")).select("doc", "m.*")
    return rows.withColumn("failed", failed_rules()).where(passes(policy)).select("doc.*")


def policy_mask(policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in policies[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would be kept without it.

    The ledger is first reduced to one count per combination of bits, at most
    2 ** rules of them.
    """
    mask, names = policy_mask(policy), list(RULES)
    combos = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]])
    one = combos.select("bits", "count", F.explode(rules).alias("r")).select("bits", "count", "r.*")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return one.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
    )
