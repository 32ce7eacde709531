"""Campaign-assignment rules as native Column expressions.

Each rule used to be a per-row Python function; here each is a ``when``
chain that runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlens.functions.text import strip_unicode_space

# Stage names (trimmed) starting with one of these levels are deals.
DEAL_LEVEL_PATTERN = r"^L[5-8]"

# Product aliases, tried in this order against the lower-cased product group:
# the first token the group contains gives its product key.
DEFAULT_PRODUCT_ALIASES: tuple[tuple[str, str], ...] = (
    ("edu", "Edu"),
    ("babi", "Babi"),
    ("tutor", "Tutor"),
)

# Campaign-name templates.  The two prefixes differ only in '_' versus '-'
# before "Demo"; the first serves non-buyers and multi-product buyers, the
# second single-product buyers with a known product.
DEFAULT_PREFIX_GENERAL = "Org_KidClass_Tu-van_Demo_"
DEFAULT_PREFIX_PRODUCT = "Org_KidClass_Tu-van-Demo_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_class(stage_name: Column | str) -> Column:
    """'Deal' for a stage name whose trimmed text starts with L5-L8, else 'Lead'.

    The test is case-sensitive, so 'l8 ...' and 'L10 ...' are leads; NULL is a
    lead.
    """
    trimmed = strip_unicode_space(_col(stage_name))
    return F.when(trimmed.rlike(DEAL_LEVEL_PATTERN), F.lit("Deal")).otherwise(F.lit("Lead"))


def buyer_type(lan_mua: Column | str) -> Column:
    """'isbuy_2sp' for rank >= 2, 'isbuy' for rank 1, else 'nobuy'."""
    r = _col(lan_mua)
    return (
        F.when(r >= 2, F.lit("isbuy_2sp"))
        .when(r == 1, F.lit("isbuy"))
        .otherwise(F.lit("nobuy"))
    )


def product_key(
    product: Column | str,
    aliases: Sequence[tuple[str, str]] = DEFAULT_PRODUCT_ALIASES,
) -> Column:
    """The key of the first alias contained in the trimmed, lower-cased product."""
    text = F.lower(strip_unicode_space(_col(product)))
    out = None
    for token, key in aliases:
        cond = text.contains(token)
        out = F.when(cond, F.lit(key)) if out is None else out.when(cond, F.lit(key))
    return out.otherwise(F.lit(None).cast("string"))


def campaign_name_for(
    stage_cls: Column | str,
    buyer: Column | str,
    key: Column | str,
    cap: Column | str,
    prefix_general: str = DEFAULT_PREFIX_GENERAL,
    prefix_product: str = DEFAULT_PREFIX_PRODUCT,
) -> Column:
    """Fill the campaign template for one phone; a NULL cap gives NULL.

    * nobuy, or isbuy without product key: ``{general}nobuy_{S}_c{cap}``
    * isbuy_2sp: ``{general}isbuy_{S}_2sp_c{cap}``
    * isbuy with key: ``{product}isbuy_{key}_{s}_c{cap}`` (s lower-cased)
    """
    s, b, k, c = _col(stage_cls), _col(buyer), _col(key), _col(cap)
    nobuy = F.concat(F.lit(prefix_general + "nobuy_"), s, F.lit("_c"), c)
    two = F.concat(F.lit(prefix_general + "isbuy_"), s, F.lit("_2sp_c"), c)
    one = F.concat(F.lit(prefix_product + "isbuy_"), k, F.lit("_"), F.lower(s), F.lit("_c"), c)
    return (
        F.when(b == "isbuy_2sp", two)
        .when((b == "isbuy") & k.isNotNull(), one)
        .otherwise(nobuy)
    )


def correlation_verdict(r: Column | str, threshold: float = 0.1) -> Column:
    """'undefined' for NULL, 'none' when |r| < threshold, else the sign."""
    r = _col(r)
    return (
        F.when(r.isNull(), F.lit("undefined"))
        .when(F.abs(r) < threshold, F.lit("none"))
        .when(r < 0, F.lit("negative"))
        .otherwise(F.lit("positive"))
    )
