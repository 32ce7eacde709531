"""Text expressions: spreadsheet-safe cleanup, white space, display names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters spreadsheet files reject: U+0000-U+0008, U+000B, U+000C and
# U+000E-U+001F.  Tab, line feed and carriage return are kept.
CONTROL_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"

# Unicode white space as Python's str.strip() removes it: Java's \s (space,
# \t, \n, \x0B, \f, \r), the separators U+001C-U+001F, NEL (U+0085) and every
# space, line and paragraph separator (\p{Z}).
_WS = r"[\s\x1C-\x1F\x85\p{Z}]"
UNICODE_EDGE_SPACE_PATTERN = rf"^{_WS}+|{_WS}+$"

# Campaign-name prefixes removed for display, in the order they are removed.
DEFAULT_DISPLAY_PREFIXES = (
    "Org_KidClass_Tu-van-Demo_",
    "Org_KidClass_Tu-van_Demo_",
    "Org_KidClass_",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control_chars(c: Column | str) -> Column:
    """Remove the characters spreadsheets reject; NULL stays NULL."""
    return F.regexp_replace(_col(c), CONTROL_CHARS_PATTERN, "")


def strip_control_chars_all(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`strip_control_chars` to every (or the given) string column."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(
        *[strip_control_chars(F.col(name)).alias(name) if name in targets else F.col(name) for name in df.columns]
    )


def strip_unicode_space(c: Column | str) -> Column:
    """Trim Unicode white space (spaces, tabs, line breaks, NBSP ...) at both ends."""
    return F.regexp_replace(_col(c), UNICODE_EDGE_SPACE_PATTERN, "")


def blank_as_null(c: Column | str) -> Column:
    """Treat the empty string as missing, as the CRM database does."""
    return F.nullif(_col(c), F.lit(""))


def short_name(
    c: Column | str,
    prefixes: Sequence[str] = DEFAULT_DISPLAY_PREFIXES,
    width: int = 40,
    keep: int = 37,
) -> Column:
    """Display name: remove each prefix everywhere, in order; shorten long names.

    A result longer than ``width`` characters keeps its first ``keep``
    characters followed by ``...``.
    """
    out = _col(c)
    for prefix in prefixes:
        out = F.replace(out, F.lit(prefix), F.lit(""))
    return F.when(F.char_length(out) > width, F.concat(F.substring(out, 1, keep), F.lit("..."))).otherwise(out)


def format_decimals(c: Column | str, digits: int) -> Column:
    """A number as text with ``digits`` decimals and no thousands separator.

    Rounds the exact binary value half to even, like Python's ``f"{x:.1f}"``
    (0.25 -> 0.2, 0.35 -> 0.3), which neither ``round`` nor ``bround`` does.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(c).cast("double"), F.lit(pattern))


def format_one_decimal(c: Column | str) -> Column:
    """A number as text with one decimal, rounded as :func:`format_decimals` does."""
    return format_decimals(c, 1)
