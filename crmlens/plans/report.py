"""Weekly and per-campaign conversion report from the two uploaded sheets.

Inputs are the hand-out sheet (one row per deal handed to sales, "L5") and
the won-order sheet (one row per paid order, "L8").  Conversion is the ratio
of two independent counts: orders are never matched to hand-outs, so a rate
may exceed 100%.

Rules every section follows:

* rows with a missing date are dropped; repeated rows count each time;
* a row's week is the Monday on or before its date's day;
* report weeks and report campaigns come from hand-outs only (a NULL
  campaign is a report campaign when it has hand-outs);
* an order belongs to the campaign exactly equal to its own; a NULL campaign
  equals nothing, so the NULL report campaign shows zero hand-outs and
  orders although its rows count in totals.

Scale notes.  Each sheet is first aggregated to (campaign, week, n), with
partial results combined map-side.  Sections that need the counts several times
write them to the checkpoint folder once.  Every section is computed from
those counts, whose size is bounded by campaigns x weeks, not by rows.
Ranking windows and totals therefore run over this small aggregate.  The
report-week list (bounded by the calendar span) is the only value collected
to the driver; it spans the campaign x week grid without a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.functions.dates import day_of, week_label, week_start
from crmlens.functions.numbers import percent_or_null, percent_or_zero
from crmlens.functions.rules import correlation_verdict
from crmlens.functions.text import DEFAULT_DISPLAY_PREFIXES, format_decimals, format_one_decimal, short_name
from crmlens.session import checkpoint_root

# Campaign segments, matched as lower-case substrings of the campaign name.
SEGMENTS = ("nobuy", "isbuy")
NONBUYER_SEGMENT = "nobuy"
BUYER_SEGMENT = "isbuy"
# Label widths of the printed report: matrices and the campaign table.
MATRIX_LABEL_WIDTH = 35
TABLE_LABEL_WIDTH = 42


def _all_rows() -> Window:
    # Totals over a per-campaign or per-week aggregate, never over raw rows.
    return Window.partitionBy()


def handout_rows(handouts: DataFrame) -> DataFrame:
    """Dated hand-outs as (campaign, week_start)."""
    return handouts.where(F.col("ngay_chia").isNotNull()).select(
        F.col("campaign_name").alias("campaign"), week_start("ngay_chia").alias("week_start")
    )


def order_rows(won_orders: DataFrame) -> DataFrame:
    """Dated won orders as (campaign, week_start)."""
    return won_orders.where(F.col("current_order_date").isNotNull()).select(
        F.col("campaign").alias("campaign"), week_start("current_order_date").alias("week_start")
    )


def _count_rows(rows: DataFrame, sheet: str) -> DataFrame:
    counted = rows.groupBy("campaign", "week_start").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.lit(sheet).alias("sheet"), "campaign", "week_start", "n")


def handout_counts(handouts: DataFrame) -> DataFrame:
    """(sheet='L5', campaign, week_start, n) of the hand-out sheet."""
    return _count_rows(handout_rows(handouts), "L5")


def campaign_week_counts(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """(sheet, campaign, week_start, n) for sheets 'L5' (hand-outs) and 'L8' (orders)."""
    return handout_counts(handouts).unionByName(_count_rows(order_rows(won_orders), "L8"))


def _sum_sheet(sheet: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("sheet") == sheet, F.col("n"))), F.lit(0)).cast("bigint")


def per_week(counts: DataFrame) -> DataFrame:
    """Per week with hand-outs: l5 and l8 of any campaign, week_no and label."""
    weeks = counts.groupBy("week_start").agg(_sum_sheet("L5").alias("l5"), _sum_sheet("L8").alias("l8"))
    weeks = weeks.where(F.col("l5") > 0)
    return weeks.select(
        "week_start",
        week_label("week_start").alias("week_label"),
        F.row_number().over(Window.orderBy("week_start")).cast("bigint").alias("week_no"),
        "l5",
        "l8",
    )


def report_week_list(counts: DataFrame) -> list:
    """The sorted report weeks, collected: bounded by the report's calendar span."""
    rows = counts.where(F.col("sheet") == "L5").select("week_start").distinct().orderBy("week_start").collect()
    return [r.week_start for r in rows]


def per_campaign(counts: DataFrame) -> DataFrame:
    """Per report campaign (NULL included): l5, l8 and sheet totals.

    l5 and l8 use plain equality, so the NULL campaign gets zeros.  The totals
    cover every row, including orders of campaigns outside the report.
    """
    camps = counts.groupBy("campaign").agg(_sum_sheet("L5").alias("l5_all"), _sum_sheet("L8").alias("l8_all"))
    camps = camps.select(
        "campaign",
        "l5_all",
        F.sum("l5_all").over(_all_rows()).alias("total_l5"),
        F.sum("l8_all").over(_all_rows()).alias("total_l8"),
        F.when(F.col("campaign").isNotNull(), F.col("l5_all")).otherwise(0).cast("bigint").alias("l5"),
        F.when(F.col("campaign").isNotNull(), F.col("l8_all")).otherwise(0).cast("bigint").alias("l8"),
    )
    return camps.where(F.col("l5_all") > 0).drop("l5_all")


def _rank(order: Sequence[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("bigint")


def _rounded(name: str) -> Column:
    """A sum of fractions for ranking: its last digits depend on the order of the rows."""
    return F.round(F.col(name), 9)


def _by_name() -> Column:
    return F.col("campaign").asc_nulls_last()


def report_weeks(handouts: DataFrame) -> DataFrame:
    """The weeks with hand-outs, numbered and labelled."""
    weeks = per_week(handout_counts(handouts))
    return weeks.select("week_start", "week_label", "week_no")


def weekly_conversion_from(counts: DataFrame) -> DataFrame:
    return per_week(counts).select(
        "week_start", "week_label", "week_no", "l5", "l8", percent_or_null("l8", "l5").alias("tlc")
    )


def weekly_conversion(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Per report week: hand-outs, orders of any campaign, and the rate."""
    out = weekly_conversion_from(campaign_week_counts(handouts, won_orders))
    return out.select("week_start", "week_label", "l5", "l8", "tlc")


def overall_conversion_from(counts: DataFrame) -> DataFrame:
    totals = counts.agg(
        _sum_sheet("L5").alias("total_l5"),
        _sum_sheet("L8").alias("total_l8"),
        F.min(F.when(F.col("sheet") == "L5", F.col("week_start"))).alias("first_week"),
        F.max(F.when(F.col("sheet") == "L5", F.col("week_start"))).alias("last_week"),
    )
    return totals.select(
        "total_l5",
        "total_l8",
        percent_or_null("total_l8", "total_l5").alias("tlc_total"),
        "first_week",
        "last_week",
        week_label("first_week").alias("first_label"),
        week_label("last_week").alias("last_label"),
    )


def overall_conversion(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Exactly one row: total hand-outs, total orders, rate, first and last report week."""
    return overall_conversion_from(campaign_week_counts(handouts, won_orders))


def campaign_conversion_from(counts: DataFrame) -> DataFrame:
    camps = per_campaign(counts)
    return camps.select(
        F.col("campaign").alias("campaign_name"),
        "l5",
        "l8",
        percent_or_zero("l8", "l5").alias("tlc"),
        percent_or_null("l5", "total_l5").alias("pct_l5"),
        percent_or_null("l8", "total_l8").alias("pct_l8"),
        _rank([F.col("l5").desc(), _by_name()]).alias("rank_l5"),
    )


def campaign_conversion(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Per report campaign: hand-outs, orders, rate and shares, ranked by hand-outs."""
    return campaign_conversion_from(campaign_week_counts(handouts, won_orders))


def _shared(counts: DataFrame) -> DataFrame:
    """``counts`` written once to the checkpoint folder, for sections that read them several times."""
    checkpoint_root(counts.sparkSession)
    return counts.checkpoint()


def _week_array(weeks: list) -> Column:
    return F.array(*[F.lit(w) for w in weeks]) if weeks else F.array().cast("array<date>")


def _week_no(weeks: list) -> Column:
    """Position of ``week_start`` in the week list, from 1."""
    return F.array_position(_week_array(weeks), F.col("week_start")).cast("bigint")


def _spread_weeks(campaigns: DataFrame, weeks: list) -> DataFrame:
    """Each campaign row repeated once per week of the (bounded) week list."""
    return campaigns.select("campaign", F.explode(_week_array(weeks)).alias("week_start"))


def conversion_grid_from(counts: DataFrame, weeks: list) -> DataFrame:
    camps = counts.where(F.col("sheet") == "L5").select("campaign").distinct()
    grid = _spread_weeks(camps, weeks)
    cells = counts.where(F.col("campaign").isNotNull()).groupBy("campaign", "week_start").agg(
        _sum_sheet("L5").alias("l5"), _sum_sheet("L8").alias("l8")
    )
    joined = grid.join(
        cells.select(F.col("campaign").alias("_c"), F.col("week_start").alias("_w"), "l5", "l8"),
        (F.col("campaign") == F.col("_c")) & (F.col("week_start") == F.col("_w")),
        "left",
    )
    l5 = F.coalesce(F.col("l5"), F.lit(0)).cast("bigint")
    l8 = F.coalesce(F.col("l8"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("campaign").alias("campaign_name"),
        "week_start",
        l5.alias("l5"),
        l8.alias("l8"),
        percent_or_zero(l8, l5).alias("tlc"),
    )


def conversion_grid(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Every report campaign x report week: hand-outs, orders and rate, zero-filled."""
    counts = _shared(campaign_week_counts(handouts, won_orders))
    return conversion_grid_from(counts, report_week_list(counts))


def campaign_rate_ranking_from(grid: DataFrame) -> DataFrame:
    sums = grid.groupBy("campaign_name").agg(F.sum("tlc").alias("rate_sum"))
    return sums.select(
        "campaign_name",
        "rate_sum",
        _rank([_rounded("rate_sum").desc(), F.col("campaign_name").asc_nulls_last()]).alias("rank_rate"),
    )


def campaign_rate_ranking(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Report campaigns ordered by the sum of their weekly conversion rates."""
    return campaign_rate_ranking_from(conversion_grid(handouts, won_orders))


def campaign_order_totals_from(grid: DataFrame) -> DataFrame:
    sums = grid.groupBy("campaign_name").agg(F.sum("l8").cast("bigint").alias("total_l8"))
    return sums.select(
        "campaign_name",
        "total_l8",
        _rank([F.col("total_l8").desc(), F.col("campaign_name").asc_nulls_last()]).alias("rank_total"),
    )


def campaign_order_totals(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Orders per report campaign within report weeks, ranked."""
    return campaign_order_totals_from(conversion_grid(handouts, won_orders))


def mix_week_list(counts: DataFrame) -> list:
    """Weeks with hand-outs of a named campaign, collected (bounded by the calendar)."""
    rows = (
        counts.where((F.col("sheet") == "L5") & F.col("campaign").isNotNull())
        .select("week_start")
        .distinct()
        .orderBy("week_start")
        .collect()
    )
    return [r.week_start for r in rows]


def campaign_mix_shares_from(counts: DataFrame, mix_weeks: list) -> DataFrame:
    named = counts.where((F.col("sheet") == "L5") & F.col("campaign").isNotNull())
    grid = _spread_weeks(named.select("campaign").distinct(), mix_weeks)
    cells = named.select(F.col("campaign").alias("_c"), F.col("week_start").alias("_w"), F.col("n").alias("_n"))
    joined = grid.join(cells, (F.col("campaign") == F.col("_c")) & (F.col("week_start") == F.col("_w")), "left")
    l5 = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    week_total = F.sum(l5).over(Window.partitionBy("week_start"))
    shares = joined.select("campaign", "week_start", l5.alias("l5"), percent_or_zero(l5, week_total).alias("share"))
    with_mean = shares.withColumn("mean_share", F.avg("share").over(Window.partitionBy("campaign")))
    ranks = (
        with_mean.select("campaign", "mean_share")
        .distinct()
        .select("campaign", _rank([_rounded("mean_share").desc(), F.col("campaign").asc()]).alias("rank_mean"))
    )
    return with_mean.join(ranks, "campaign").select(
        F.col("campaign").alias("campaign_name"), "week_start", "l5", "share", "mean_share", "rank_mean"
    )


def campaign_mix_shares(handouts: DataFrame) -> DataFrame:
    """Each named campaign's share of every mix week's hand-outs and its mean share."""
    counts = _shared(handout_counts(handouts))
    return campaign_mix_shares_from(counts, mix_week_list(counts))


def _segment_flag(name: Column, segment: str) -> Column:
    return F.coalesce(F.lower(name).contains(segment), F.lit(False))


def segment_conversion_from(counts: DataFrame) -> DataFrame:
    camps = per_campaign(counts)
    # One aggregate over the per-campaign table; the totals are constant per row.
    aggs = []
    for seg in SEGMENTS:
        member = _segment_flag(F.col("campaign"), seg)
        aggs += [
            F.coalesce(F.sum(F.when(member, F.col("l5"))), F.lit(0)).cast("bigint").alias(f"{seg}_l5"),
            F.coalesce(F.sum(F.when(member, F.col("l8"))), F.lit(0)).cast("bigint").alias(f"{seg}_l8"),
        ]
    one = camps.agg(*aggs, F.max("total_l5").alias("total_l5"), F.max("total_l8").alias("total_l8"))
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).alias("segment"), F.col(f"{s}_l5").alias("l5"), F.col(f"{s}_l8").alias("l8"))
                for s in SEGMENTS
            ]
        )
    )
    long = one.select(rows.alias("_s"), "total_l5", "total_l8").select("_s.*", "total_l5", "total_l8")
    return long.select(
        "segment",
        "l5",
        "l8",
        percent_or_zero("l8", "l5").alias("tlc"),
        percent_or_null("l5", "total_l5").alias("pct_l5"),
        percent_or_null("l8", "total_l8").alias("pct_l8"),
    )


def segment_conversion(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Hand-outs, orders, rate and shares of the non-buyer and buyer segments."""
    return segment_conversion_from(campaign_week_counts(handouts, won_orders))


def segment_lift_from(counts: DataFrame) -> DataFrame:
    seg = segment_conversion_from(counts)
    one = seg.agg(
        F.max(F.when(F.col("segment") == NONBUYER_SEGMENT, F.col("tlc"))).alias("nobuy_tlc"),
        F.max(F.when(F.col("segment") == BUYER_SEGMENT, F.col("tlc"))).alias("isbuy_tlc"),
    )
    return one.select("nobuy_tlc", "isbuy_tlc", F.try_divide("isbuy_tlc", "nobuy_tlc").alias("lift"))


def segment_lift(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Buyer-segment conversion divided by non-buyer conversion (NULL when the latter is 0)."""
    return segment_lift_from(campaign_week_counts(handouts, won_orders))


def weekly_segment_share_from(counts: DataFrame) -> DataFrame:
    nobuy = F.when(
        (F.col("sheet") == "L5") & _segment_flag(F.col("campaign"), NONBUYER_SEGMENT), F.col("n")
    )
    weeks = counts.groupBy("week_start").agg(
        _sum_sheet("L5").alias("l5"),
        F.coalesce(F.sum(nobuy), F.lit(0)).cast("bigint").alias("nobuy_l5"),
        _sum_sheet("L8").alias("l8"),
    )
    return weeks.where(F.col("l5") > 0).select(
        "week_start",
        "l5",
        "nobuy_l5",
        percent_or_null("nobuy_l5", "l5").alias("nobuy_pct"),
        "l8",
        percent_or_null("l8", "l5").alias("tlc"),
    )


def weekly_segment_share(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Per report week: non-buyer share of hand-outs beside the overall rate."""
    return weekly_segment_share_from(campaign_week_counts(handouts, won_orders))


def mix_correlation_from(counts: DataFrame) -> DataFrame:
    weekly = weekly_segment_share_from(counts)
    stats = weekly.agg(
        F.count(F.lit(1)).alias("weeks"),
        F.covar_pop("nobuy_pct", "tlc").alias("_cov"),
        F.stddev_pop("nobuy_pct").alias("_sx"),
        F.stddev_pop("tlc").alias("_sy"),
    )
    corr = F.when(F.col("weeks") < 2, F.lit(0.0)).otherwise(
        F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    )
    return stats.select(F.col("weeks").cast("bigint").alias("weeks"), corr.alias("corr")).select(
        "weeks", "corr", correlation_verdict(F.col("corr")).alias("verdict")
    )


def mix_correlation(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Pearson correlation of weekly non-buyer share and weekly rate, with a verdict."""
    return mix_correlation_from(campaign_week_counts(handouts, won_orders))


def _label(c: Column, width: int, prefixes: Sequence[str]) -> Column:
    return F.substring(short_name(c, prefixes), 1, width)


def weekly_conversion_text_from(counts: DataFrame) -> DataFrame:
    weekly = weekly_conversion_from(counts)
    return weekly.select("week_no", "week_label", "l5", "l8", format_one_decimal("tlc").alias("tlc_text"))


def weekly_conversion_text(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """The weekly overview table as printed cells."""
    return weekly_conversion_text_from(campaign_week_counts(handouts, won_orders))


def campaign_conversion_text_from(counts: DataFrame, prefixes: Sequence[str] = DEFAULT_DISPLAY_PREFIXES) -> DataFrame:
    camps = campaign_conversion_from(counts)
    return camps.select(
        "rank_l5",
        _label(F.col("campaign_name"), TABLE_LABEL_WIDTH, prefixes).alias("label"),
        "l5",
        "l8",
        format_one_decimal("tlc").alias("tlc_text"),
        format_one_decimal("pct_l5").alias("pct_l5_text"),
        format_one_decimal("pct_l8").alias("pct_l8_text"),
    )


def campaign_conversion_text(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """The per-campaign conversion table as printed cells."""
    return campaign_conversion_text_from(campaign_week_counts(handouts, won_orders))


def conversion_matrix_cells_from(counts: DataFrame, weeks: list, prefixes=DEFAULT_DISPLAY_PREFIXES) -> DataFrame:
    grid = conversion_grid_from(counts, weeks)
    ranks = campaign_rate_ranking_from(grid).select(F.col("campaign_name").alias("_c"), "rank_rate")
    cell = F.when(F.col("tlc") == 0, F.lit("-")).otherwise(format_one_decimal("tlc"))
    return grid.join(ranks, grid["campaign_name"].eqNullSafe(ranks["_c"])).select(
        "rank_rate",
        _week_no(weeks).alias("week_no"),
        _label(F.col("campaign_name"), MATRIX_LABEL_WIDTH, prefixes).alias("label"),
        cell.alias("cell"),
    )


def conversion_matrix_cells(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """The campaign x week conversion matrix as printed cells, rows by rate sum."""
    counts = _shared(campaign_week_counts(handouts, won_orders))
    return conversion_matrix_cells_from(counts, report_week_list(counts))


def orders_matrix_cells_from(counts: DataFrame, weeks: list, prefixes=DEFAULT_DISPLAY_PREFIXES) -> DataFrame:
    grid = conversion_grid_from(counts, weeks)
    totals = campaign_order_totals_from(grid).select(F.col("campaign_name").alias("_c"), "rank_total", "total_l8")
    cell = F.when(F.col("l8") == 0, F.lit("-")).otherwise(F.col("l8").cast("string"))
    return grid.join(totals, grid["campaign_name"].eqNullSafe(totals["_c"])).select(
        "rank_total",
        _week_no(weeks).alias("week_no"),
        _label(F.col("campaign_name"), MATRIX_LABEL_WIDTH, prefixes).alias("label"),
        cell.alias("cell"),
        F.col("total_l8").cast("string").alias("total"),
    )


def orders_matrix_cells(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """The campaign x week won-orders matrix as printed cells with a total column."""
    counts = _shared(campaign_week_counts(handouts, won_orders))
    return orders_matrix_cells_from(counts, report_week_list(counts))


def campaign_mix_cells_from(counts: DataFrame, mix_weeks: list, prefixes=DEFAULT_DISPLAY_PREFIXES) -> DataFrame:
    shares = campaign_mix_shares_from(counts, mix_weeks)
    cell = F.when(F.col("share") == 0, F.lit("-")).otherwise(format_one_decimal("share"))
    return shares.select(
        "rank_mean",
        "week_start",
        _label(F.col("campaign_name"), MATRIX_LABEL_WIDTH, prefixes).alias("label"),
        cell.alias("cell"),
        format_one_decimal("mean_share").alias("mean_text"),
    )


def campaign_mix_cells(handouts: DataFrame) -> DataFrame:
    """The weekly hand-out share matrix as printed cells with the mean column."""
    counts = _shared(handout_counts(handouts))
    return campaign_mix_cells_from(counts, mix_week_list(counts))


def campaign_segments(campaigns: DataFrame) -> DataFrame:
    """Per campaign: whether its name marks the non-buyer and/or buyer segment."""
    return campaigns.select(
        "id",
        "campaign_name",
        _segment_flag(F.col("campaign_name"), NONBUYER_SEGMENT).alias("is_nobuy"),
        _segment_flag(F.col("campaign_name"), BUYER_SEGMENT).alias("is_isbuy"),
    )


def campaign_short_names(handouts: DataFrame, prefixes: Sequence[str] = DEFAULT_DISPLAY_PREFIXES) -> DataFrame:
    """Display names of the hand-out campaigns: short name and both label widths."""
    names = handouts.select("campaign_name").where(F.col("campaign_name").isNotNull()).distinct()
    short = short_name(F.col("campaign_name"), prefixes)
    return names.select("campaign_name", short.alias("short_name")).select(
        "campaign_name",
        "short_name",
        F.substring("short_name", 1, MATRIX_LABEL_WIDTH).alias("matrix_label"),
        F.substring("short_name", 1, TABLE_LABEL_WIDTH).alias("table_label"),
    )


def report_input_audit(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """Per uploaded sheet: rows, undated rows, rows without campaign, repeated rows, date span."""

    def audit(df: DataFrame, sheet: str, date_col: str, camp_col: str) -> DataFrame:
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(date_col).isNull()).alias("undated"),
            F.count_if(F.col(camp_col).isNull()).alias("null_campaign"),
            F.min(day_of(date_col)).alias("first_day"),
            F.max(day_of(date_col)).alias("last_day"),
        )
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        stacked = stats.select(
            "*", F.lit(None).cast("bigint").alias("_distinct")
        ).unionByName(
            distinct_rows.select(
                F.lit(None).cast("bigint").alias("rows"),
                F.lit(None).cast("bigint").alias("undated"),
                F.lit(None).cast("bigint").alias("null_campaign"),
                F.lit(None).cast("date").alias("first_day"),
                F.lit(None).cast("date").alias("last_day"),
                "_distinct",
            )
        )
        one = stacked.agg(
            F.max("rows").alias("rows"),
            F.max("undated").alias("undated"),
            F.max("null_campaign").alias("null_campaign"),
            F.max("_distinct").alias("_distinct"),
            F.max("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        return one.select(
            F.lit(sheet).alias("sheet"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("undated").cast("bigint").alias("undated"),
            F.col("null_campaign").cast("bigint").alias("null_campaign"),
            (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated"),
            "first_day",
            "last_day",
        )

    return audit(handouts, "handouts", "ngay_chia", "campaign_name").unionByName(
        audit(won_orders, "won_orders", "current_order_date", "campaign")
    )


# The whole report as one long table ---------------------------------------------------------

REPORT_COLUMNS = ("section", "row_no", "row_key", "row_label", "column", "value", "cell")


def _long(df: DataFrame, section: str, row_no: Column, row_key: Column, row_label: Column, measures) -> DataFrame:
    """Unpivot ``measures`` = [(column name, value Column, cell Column)] into report rows."""
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column"),
                    value.cast("double").alias("value"),
                    cell.cast("string").alias("cell"),
                )
                for name, value, cell in measures
            ]
        )
    )
    return df.select(
        F.lit(section).alias("section"),
        row_no.cast("bigint").alias("row_no"),
        row_key.cast("string").alias("row_key"),
        row_label.cast("string").alias("row_label"),
        cells.alias("_m"),
    ).select("section", "row_no", "row_key", "row_label", "_m.column", "_m.value", "_m.cell")


def _count_cell(c: Column) -> Column:
    return c.cast("string")


def _pct(name: str) -> tuple:
    return (name, F.col(name), format_one_decimal(name))


def conversion_report_from(counts: DataFrame, weeks: list, mix_weeks: list, prefixes=DEFAULT_DISPLAY_PREFIXES):
    """Every figure of the report from the shared (sheet, campaign, week, n) counts."""
    overview = _long(
        overall_conversion_from(counts),
        "overview",
        F.lit(1),
        F.lit("total"),
        F.lit("total"),
        [
            ("total_l5", F.col("total_l5"), _count_cell(F.col("total_l5"))),
            ("total_l8", F.col("total_l8"), _count_cell(F.col("total_l8"))),
            _pct("tlc_total"),
            ("first_week", F.lit(None), F.col("first_label")),
            ("last_week", F.lit(None), F.col("last_label")),
        ],
    )
    weekly = _long(
        weekly_conversion_from(counts),
        "weekly",
        F.col("week_no"),
        F.col("week_start"),
        F.col("week_label"),
        [("l5", F.col("l5"), _count_cell(F.col("l5"))), ("l8", F.col("l8"), _count_cell(F.col("l8"))), _pct("tlc")],
    )
    campaigns = _long(
        campaign_conversion_from(counts),
        "campaigns",
        F.col("rank_l5"),
        F.col("campaign_name"),
        _label(F.col("campaign_name"), TABLE_LABEL_WIDTH, prefixes),
        [
            ("l5", F.col("l5"), _count_cell(F.col("l5"))),
            ("l8", F.col("l8"), _count_cell(F.col("l8"))),
            _pct("tlc"),
            _pct("pct_l5"),
            _pct("pct_l8"),
        ],
    )
    mix = campaign_mix_shares_from(counts, mix_weeks)
    mean_rows = mix.select("campaign_name", "rank_mean", "mean_share").distinct()
    mix_cells = _matrix(mix, "mix", "rank_mean", "share", prefixes).unionByName(
        _long(
            mean_rows,
            "mix",
            F.col("rank_mean"),
            F.col("campaign_name"),
            _label(F.col("campaign_name"), MATRIX_LABEL_WIDTH, prefixes),
            [("mean", F.col("mean_share"), format_one_decimal("mean_share"))],
        )
    )
    grid = conversion_grid_from(counts, weeks)
    rates = campaign_rate_ranking_from(grid).select(F.col("campaign_name").alias("_c"), "rank_rate")
    rate_matrix = _matrix(
        grid.join(rates, grid["campaign_name"].eqNullSafe(rates["_c"])), "conversion_matrix", "rank_rate", "tlc", prefixes
    )
    totals = campaign_order_totals_from(grid).select(F.col("campaign_name").alias("_c"), "rank_total", "total_l8")
    with_totals = grid.join(totals, grid["campaign_name"].eqNullSafe(totals["_c"]))
    orders_matrix = _matrix(with_totals, "orders_matrix", "rank_total", "l8", prefixes, integer=True).unionByName(
        _long(
            totals,
            "orders_matrix",
            F.col("rank_total"),
            F.col("_c"),
            _label(F.col("_c"), MATRIX_LABEL_WIDTH, prefixes),
            [("total", F.col("total_l8"), _count_cell(F.col("total_l8")))],
        )
    )
    segments = _long(
        segment_conversion_from(counts),
        "segments",
        F.when(F.col("segment") == NONBUYER_SEGMENT, 1).otherwise(2),
        F.col("segment"),
        F.col("segment"),
        [
            ("l5", F.col("l5"), _count_cell(F.col("l5"))),
            ("l8", F.col("l8"), _count_cell(F.col("l8"))),
            _pct("tlc"),
            _pct("pct_l5"),
            _pct("pct_l8"),
        ],
    )
    lift = _long(
        segment_lift_from(counts),
        "conclusion",
        F.lit(1),
        F.lit("segments"),
        F.lit("segments"),
        [_pct("nobuy_tlc"), _pct("isbuy_tlc"), _pct("lift")],
    )
    corr = _long(
        mix_correlation_from(counts),
        "conclusion",
        F.lit(2),
        F.lit("correlation"),
        F.lit("correlation"),
        [
            ("weeks", F.col("weeks"), _count_cell(F.col("weeks"))),
            ("corr", F.col("corr"), format_decimals("corr", 3)),
            ("verdict", F.lit(None), F.col("verdict")),
        ],
    )
    parts = [overview, weekly, campaigns, mix_cells, rate_matrix, orders_matrix, segments, lift, corr]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def _matrix(df: DataFrame, section: str, rank_col: str, measure: str, prefixes, integer: bool = False) -> DataFrame:
    """Campaign x week cells: column = the week's Monday, '-' for zero."""
    name = "campaign_name"
    text = F.col(measure).cast("string") if integer else format_one_decimal(measure)
    return df.select(
        F.lit(section).alias("section"),
        F.col(rank_col).cast("bigint").alias("row_no"),
        F.col(name).cast("string").alias("row_key"),
        _label(F.col(name), MATRIX_LABEL_WIDTH, prefixes).alias("row_label"),
        F.col("week_start").cast("string").alias("column"),
        F.col(measure).cast("double").alias("value"),
        F.when(F.col(measure) == 0, F.lit("-")).otherwise(text).alias("cell"),
    )


def conversion_report(handouts: DataFrame, won_orders: DataFrame) -> DataFrame:
    """The whole weekly and per-campaign conversion report as one long table.

    Columns: section, row_no (display order), row_key (week, campaign or
    segment), row_label (as printed), column, value (the figure) and cell
    (the figure as printed).  Both sheets are aggregated once; the small
    counts are checkpointed and every section derives from them.
    """
    counts = _shared(campaign_week_counts(handouts, won_orders))
    return conversion_report_from(counts, report_week_list(counts), mix_week_list(counts))


def approx_distinct_handout_phones(handouts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per hand-out campaign: exact rows and an estimate of distinct phones.

    Phones are exact text; NULL and '' are not phones.  HyperLogLog++
    sketches are merged map-side, so a campaign's phones are never gathered
    in one place.  The estimate is bounded by the row count, which is a hard
    upper bound of the true value.
    """
    phone = F.nullif(F.col("phone"), F.lit(""))
    per_campaign = handouts.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(phone, relative_error).alias("_approx")
    )
    return per_campaign.select(
        "campaign_name", "rows", F.least(F.col("_approx"), F.col("rows")).cast("bigint").alias("phones_approx")
    )


def wide_matrix(cells: DataFrame, row_cols: Sequence[str], column_col: str, value_col: str, columns: list) -> DataFrame:
    """Pivot long matrix cells to one column per value of ``columns`` (in that order).

    The pivot values are given explicitly (for example the report-week list),
    so Spark needs no extra pass to discover them and the width is bounded
    by the caller.  Use it as the last step, for display.
    """
    values = [str(c) for c in columns]
    return (
        cells.withColumn(column_col, F.col(column_col).cast("string"))
        .groupBy(*row_cols)
        .pivot(column_col, values)
        .agg(F.first(value_col))
    )
