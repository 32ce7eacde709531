"""Column -> Column expressions used by the jobs; all run inside the JVM."""

from crmlens.functions.dates import day_of, month_of, week_label, week_start
from crmlens.functions.numbers import percent_or_null, percent_or_zero
from crmlens.functions.rules import (
    buyer_type,
    campaign_name_for,
    correlation_verdict,
    product_key,
    stage_class,
)
from crmlens.functions.text import (
    blank_as_null,
    format_decimals,
    format_one_decimal,
    short_name,
    strip_control_chars,
    strip_control_chars_all,
    strip_unicode_space,
)

__all__ = [
    "blank_as_null",
    "buyer_type",
    "campaign_name_for",
    "correlation_verdict",
    "day_of",
    "format_decimals",
    "format_one_decimal",
    "month_of",
    "percent_or_null",
    "percent_or_zero",
    "product_key",
    "short_name",
    "stage_class",
    "strip_control_chars",
    "strip_control_chars_all",
    "strip_unicode_space",
    "week_label",
    "week_start",
]
