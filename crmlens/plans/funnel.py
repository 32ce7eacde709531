"""Deal funnel: stage list, qualifying stage moves, milestones and reach.

A deal climbs the sales funnel through stages whose ``sort`` orders them.
Level k (1 ... 8) is reached at the first move to a stage of sort >= 20 + 10k,
so a jump straight to level 5 stamps levels 1 ... 5 with the same time.
Only moves to stages of sort 20 ... 100 count; sorts above 100 are lost or
archived deals.

Scale notes.  The stage history is the largest table and is skewed (one
automated deal may own a large share of it).  Every job here first drops the
moves that don't count, by a join with the small stage list, and aggregates the
rest per deal.  Partial results are combined before the shuffle, so a deal with
very many moves costs no more than another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.functions.dates import day_of, week_start
from crmlens.functions.numbers import percent_or_null
from crmlens.functions.text import blank_as_null
from crmlens.operators.relational import latest_per_key, restrict_to_keys

# The sales funnel's deal category and the entity pattern of its stages
# (a LIKE pattern: case-sensitive, '_' matches any one character).
FUNNEL_CATEGORY = 11
STAGE_ENTITY_PATTERN = "DEAL_STAGE%"
# Stage sorts that count as funnel progress.
SORT_LOW, SORT_HIGH = 20, 100
# Minimum stage sort for funnel levels L1 ... L8.
LEVEL_SORTS = (30, 40, 50, 60, 70, 80, 90, 100)
LEVELS = tuple(range(1, len(LEVEL_SORTS) + 1))


def stage_dimension(
    crm_stages: DataFrame,
    category: int = FUNNEL_CATEGORY,
    entity_pattern: str = STAGE_ENTITY_PATTERN,
) -> DataFrame:
    """The stages of one deal pipeline: id, category_id, stage_name, status_id, sort."""
    return crm_stages.where((F.col("category_id") == category) & F.col("entity_id").like(entity_pattern)).select(
        "id",
        "category_id",
        F.col("name").alias("stage_name"),
        "status_id",
        "sort",
    )


def contact_phone_values(contact_phones: DataFrame, entity: str = "CONTACT") -> DataFrame:
    """Distinct (element_id, phone) of one entity's phone fields; '' becomes NULL."""
    return (
        contact_phones.where((F.col("entity_id") == entity) & (F.col("type_id") == "PHONE"))
        .select("element_id", blank_as_null("value").alias("phone"))
        .distinct()
    )


def deal_stage_moves(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Every stage move of a funnel deal with the sort and name of its stage.

    Moves are matched on (stage_id, the deal's category); moves of other
    categories, of unlisted stages or of unknown deals drop out.  Repeated
    history rows stay.  This is a row-level join, so the skewed deal's rows
    are split by AQE's skew-join handling rather than aggregated away.
    """
    dim = stage_dimension(crm_stages)
    owners = deals.select(F.col("id").alias("owner_id"), F.col("category_id").alias("deal_category"))
    moves = stage_history.select(
        "id", "owner_id", "created_time", "stage_id"
    ).join(owners, "owner_id")
    return moves.join(
        dim.select(
            F.col("status_id").alias("d_status"),
            F.col("category_id").alias("d_category"),
            "sort",
            "stage_name",
        ),
        (F.col("stage_id") == F.col("d_status")) & (F.col("deal_category") == F.col("d_category")),
    ).select("id", "owner_id", "created_time", "stage_id", "sort", "stage_name")


def qualifying_stages(crm_stages: DataFrame) -> DataFrame:
    """(stage_id, deal_category, sort) of funnel stages with sort 20 ... 100."""
    dim = stage_dimension(crm_stages).where(F.col("sort").between(SORT_LOW, SORT_HIGH))
    return dim.select(F.col("status_id").alias("stage_id"), F.col("category_id").alias("deal_category"), "sort")


def deal_progress(
    crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, progress: Sequence[Column], carry: Sequence[Column] = ()
) -> DataFrame:
    """Per deal with a qualifying move: owner_id, ``progress`` and ``carry``.

    ``progress`` are aggregates over the deal's qualifying moves (``sort`` and
    ``created_time``) that repeated rows don't change.  They are formed per
    (deal, category) before ``deals`` is joined on both, so the history is shuffled
    once, already combined.  ``carry`` are aliased columns of ``deals``.
    """
    moves = stage_history.join(qualifying_stages(crm_stages), "stage_id")
    per_deal = moves.groupBy("owner_id", "deal_category").agg(*progress)
    owners = deals.select(F.col("id").alias("owner_id"), F.col("category_id").alias("deal_category"), *carry)
    return per_deal.join(owners, ["owner_id", "deal_category"]).drop("deal_category")


def level_columns(sort: Column, time: Column) -> list[Column]:
    """Aggregates l1 ... l8: earliest time at or beyond each level's sort."""
    return [F.min(F.when(sort >= s, time)).alias(f"l{k}") for k, s in zip(LEVELS, LEVEL_SORTS)]


def deal_milestones(
    crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, carry: Sequence[Column] = ()
) -> DataFrame:
    """Per deal with a qualifying move: owner_id, l1 ... l8, max_deal_stage_sort and ``carry``."""
    levels = level_columns(F.col("sort"), F.col("created_time"))
    furthest = F.max("sort").alias("max_deal_stage_sort")
    return deal_progress(crm_stages, deals, stage_history, [*levels, furthest], carry)


def campaign_groups(campaigns: DataFrame) -> DataFrame:
    """campaign id -> camp_level2."""
    return campaigns.select(F.col("id").alias("campaign_id"), "camp_level2")


def deal_funnel_milestones(
    crm_stages: DataFrame,
    deals: DataFrame,
    contact_phones: DataFrame,
    stage_history: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Per (deal, phone): first time at each of the eight levels and furthest sort.

    Deals without a qualifying move are absent.  A deal has one row per
    distinct phone of its contact; a deal without phones, or with an empty
    phone value, has a row with a NULL phone.
    """
    milestones = deal_milestones(crm_stages, deals, stage_history, deal_info_columns())
    return milestone_rows(milestones, deals, contact_phones, campaigns)


def deal_info_columns() -> list[Column]:
    """Deal columns each milestone row reports: current stage, contact, campaign, day."""
    return [
        F.col("stage_id").alias("deal_stage_id"),
        F.col("contact_id").alias("deal_contact_id"),
        F.col("uf_crm_campaign_code").alias("deal_campaign_id"),
        day_of("date_create").alias("deal_day"),
    ]


def milestone_rows(milestones: DataFrame, deals: DataFrame, contact_phones: DataFrame, campaigns: DataFrame):
    """Expand per-deal milestones to (deal, phone) rows with stage, group and day.

    ``milestones`` either carries the deal columns of
    :func:`deal_info_columns` or gets them from ``deals`` by id.
    """
    if "deal_contact_id" not in milestones.columns:
        info = deals.select(F.col("id").alias("owner_id"), *deal_info_columns())
        milestones = milestones.join(info, "owner_id")
    phones = contact_phone_values(contact_phones).withColumnRenamed("element_id", "deal_contact_id")
    joined = (
        milestones.join(
            campaign_groups(campaigns).withColumnRenamed("campaign_id", "deal_campaign_id"), "deal_campaign_id", "left"
        )
        .join(phones, "deal_contact_id", "left")
    )
    return joined.select(
        F.col("owner_id").alias("id"),
        "phone",
        F.col("deal_stage_id").alias("stage_id"),
        "camp_level2",
        *[f"l{k}" for k in LEVELS],
        F.col("deal_day").alias("date_create"),
        "max_deal_stage_sort",
    )


def _levels_long(per_group: DataFrame, group_col: str) -> DataFrame:
    """Unpivot count columns r1 ... r8 into (group, level, deals_counted, deals)."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).cast("bigint").alias("level"), F.col(f"r{k}").alias("deals")) for k in LEVELS])
    )
    out = per_group.select(group_col, "deals_counted", stacked.alias("_lv"))
    return out.select(
        group_col,
        F.col("_lv.level").alias("level"),
        "deals_counted",
        F.col("_lv.deals").alias("deals"),
        percent_or_null(F.col("_lv.deals"), F.col("deals_counted")).alias("reach_pct"),
    )


def _reach_counts(milestones: DataFrame, group: Column, group_col: str) -> DataFrame:
    return milestones.groupBy(group.alias(group_col)).agg(
        F.count(F.lit(1)).alias("deals_counted"),
        *[F.count(f"l{k}").alias(f"r{k}") for k in LEVELS],
    )


def funnel_reach_by_group(
    crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Per campaign group and level: funnel deals, those reaching it, and the share."""
    milestones = deal_milestones(
        crm_stages, deals, stage_history, [F.col("uf_crm_campaign_code").alias("campaign_id")]
    )
    with_group = milestones.join(campaign_groups(campaigns), "campaign_id", "left")
    return _levels_long(_reach_counts(with_group, F.col("camp_level2"), "camp_level2"), "camp_level2")


def weekly_funnel_reach(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Per creation week and level: funnel deals created, those reaching it, and the share."""
    with_week = deal_milestones(crm_stages, deals, stage_history, [week_start("date_create").alias("week_start")])
    return _levels_long(_reach_counts(with_week, F.col("week_start"), "week_start"), "week_start")


def crm_weekly_conversion(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Per week of reaching level 5: those deals, how many reached level 8, and the rate."""
    milestones = deal_milestones(crm_stages, deals, stage_history).where(F.col("l5").isNotNull())
    return (
        milestones.groupBy(week_start("l5").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("deals_l5"), F.count("l8").alias("deals_l8"))
        .select("week_start", "deals_l5", "deals_l8", percent_or_null("deals_l8", "deals_l5").alias("tlc"))
    )


def funnel_milestone_percentiles(
    crm_stages: DataFrame,
    deals: DataFrame,
    stage_history: DataFrame,
    campaigns: DataFrame,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median hours from creation day to each level, per campaign group.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side,
    so no group is ever gathered in one task; with the default accuracy the
    rank error is at most 1/10,000 of the group size.
    """
    milestones = deal_milestones(
        crm_stages,
        deals,
        stage_history,
        [
            F.col("uf_crm_campaign_code").alias("campaign_id"),
            F.to_timestamp_ntz(day_of("date_create")).alias("_day"),
        ],
    )
    joined = milestones.join(campaign_groups(campaigns), "campaign_id", "left")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).cast("bigint").alias("level"), F.col(f"l{k}").alias("t")) for k in LEVELS])
    )
    long = joined.select("camp_level2", "_day", stacked.alias("_lv")).where(F.col("_lv.t").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("_day"), F.col("_lv.t")) / F.lit(3_600_000_000.0)
    return (
        long.select("camp_level2", F.col("_lv.level").alias("level"), hours.alias("hours"))
        .groupBy("camp_level2", "level")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("hours", 0.5, accuracy).cast("double").alias("median_hours"),
        )
    )


def phone_deal_furthest(
    crm_stages: DataFrame,
    deals: DataFrame,
    contact_phones: DataFrame,
    stage_history: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Per phone: the furthest sort of its newest funnel deal (latest creation day, then id).

    With ``keys`` (a DataFrame with a ``phone`` column) only those phones are
    computed: the list is followed to its contacts, their deals and the moves of
    these deals before anything is aggregated.  That is exact because the phone
    is the grouping key.
    """
    phones = contact_phone_values(contact_phones).where(F.col("phone").isNotNull())
    phones = phones.withColumnRenamed("element_id", "contact_id")
    if keys is not None:
        phones = restrict_to_keys(phones, keys, "phone")
        deals = restrict_to_keys(deals, phones, "contact_id")
        stage_history = stage_history.join(deals.select(F.col("id").alias("owner_id")), "owner_id", "left_semi")
    carry = [F.col("contact_id").alias("contact_id"), day_of("date_create").alias("day")]
    furthest = deal_progress(crm_stages, deals, stage_history, [F.max("sort").alias("max_sort")], carry)
    pairs = furthest.where(F.col("contact_id").isNotNull()).join(phones, "contact_id")
    return latest_per_key(pairs, ["phone"], [F.col("day"), F.col("owner_id")], ["max_sort"])


def stage_names_by_sort(crm_stages: DataFrame) -> DataFrame:
    """sort -> the smallest stage name (by code point) of the funnel stages with that sort."""
    return stage_dimension(crm_stages).groupBy("sort").agg(F.min("stage_name").alias("stage_name"))


def latest_deal_stage(
    crm_stages: DataFrame,
    deals: DataFrame,
    contact_phones: DataFrame,
    stage_history: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Per phone: the name of the furthest stage reached by the phone's newest deal."""
    per_phone = phone_deal_furthest(crm_stages, deals, contact_phones, stage_history, keys)
    names = stage_names_by_sort(crm_stages).withColumnRenamed("sort", "max_sort")
    return per_phone.join(names, "max_sort", "left").select("phone", "stage_name")


def deal_stage_durations(
    crm_stages: DataFrame,
    deals: DataFrame,
    stage_history: DataFrame,
    campaigns: DataFrame,
    accuracy: int = 10_000,
) -> DataFrame:
    """Funnel velocity: hours from reaching level k to reaching level k + 1.

    Per campaign group and k in 1 ... 7, over deals that reached both levels:
    ``deals``, an approximate ``median_hours`` (rank error at most
    1/``accuracy`` of the group) and the exact ``mean_hours``.  A jump over
    several levels counts as zero hours for the skipped steps.
    """
    milestones = deal_milestones(
        crm_stages, deals, stage_history, [F.col("uf_crm_campaign_code").alias("campaign_id")]
    ).join(campaign_groups(campaigns), "campaign_id", "left")
    steps = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).cast("bigint").alias("from_level"),
                    (F.timestamp_diff("MICROSECOND", F.col(f"l{k}"), F.col(f"l{k + 1}")) / F.lit(3_600_000_000.0)).alias(
                        "hours"
                    ),
                )
                for k in LEVELS[:-1]
            ]
        )
    )
    long = milestones.select("camp_level2", steps.alias("_s")).where(F.col("_s.hours").isNotNull())
    return (
        long.select("camp_level2", "_s.from_level", "_s.hours")
        .groupBy("camp_level2", "from_level")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.percentile_approx("hours", 0.5, accuracy).cast("double").alias("median_hours"),
            F.avg("hours").alias("mean_hours"),
        )
    )


def _closed_before(limit: int) -> Column:
    """Percentage of deals that reached the level within ``limit`` days, from the share still open after each day."""
    return (F.lit(1.0) - F.coalesce(F.min(F.when(F.col("days") <= limit, F.col("open"))), F.lit(1.0))) * F.lit(100.0)


def funnel_level_times(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Days from a deal's creation to each level, counting deals that haven't got there yet.

    Kaplan-Meier estimate per campaign group and level.  A deal that hasn't reached the
    level is known to be open up to the latest move in the history; after that it no
    longer counts among those that could have.  Of the deals open for d days or more,
    a share reaches the level on day d; the product of what is left over the days is
    the share still open.  The estimate runs over counts per day, as many as the calendar has.
    """
    seen_until = stage_history.agg(F.max("created_time")).first()[0]
    carry = [F.col("uf_crm_campaign_code").alias("campaign_id"), "date_create"]
    milestones = deal_milestones(crm_stages, deals, stage_history, carry).join(campaign_groups(campaigns), "campaign_id", "left")
    levels = F.explode(F.array(*[F.struct(F.lit(k).cast("bigint").alias("level"), F.col(f"l{k}").alias("time")) for k in LEVELS]))
    times = milestones.select("camp_level2", "date_create", levels.alias("at")).select("camp_level2", "date_create", "at.*")
    days = F.greatest(F.timestamp_diff("DAY", "date_create", F.coalesce("time", F.lit(seen_until).cast("timestamp_ntz"))), F.lit(0))
    per_day = times.groupBy("camp_level2", "level", days.alias("days")).agg(F.count("time").alias("reached"), F.count(F.lit(1)).alias("deals"))

    own = Window.partitionBy("camp_level2", "level")
    still = F.sum("deals").over(own.orderBy(F.desc("days")))
    left = F.sum(F.log(F.nullif(F.lit(1.0) - F.col("reached") / F.col("still"), F.lit(0.0)))).over(own.orderBy("days"))
    curve = per_day.withColumn("still", still).withColumn(
        "open", F.when(F.col("reached") == F.col("still"), 0.0).otherwise(F.exp(F.coalesce(left, F.lit(0.0))))
    )
    return curve.groupBy("camp_level2", "level").agg(
        F.sum("deals").alias("deals"),
        F.sum("reached").alias("reached"),
        _closed_before(7).alias("reached_7"),
        _closed_before(30).alias("reached_30"),
        F.min(F.when(F.col("open") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
    )


def open_deal_forecast(crm_stages: DataFrame, deals: DataFrame, stage_history: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Open deals per campaign group and stage, with what won and lost deals that were in the stage lead to expect.

    A deal is open below the last stage sort, won at it and lost beyond.  Every closed
    deal counts once for each stage it was ever moved into, over all campaigns.
    """
    stages = stage_dimension(crm_stages).groupBy(F.col("status_id").alias("stage_id")).agg(F.max("sort").alias("sort"))
    funnel = deals.where(F.col("category_id") == FUNNEL_CATEGORY).join(stages, "stage_id")
    closed = funnel.where(F.col("sort") >= SORT_HIGH).select(F.col("id").alias("owner_id"), (F.col("sort") == SORT_HIGH).alias("won"))
    visits = stage_history.join(stages, "stage_id", "left_semi").select("owner_id", "stage_id").distinct()
    rates = visits.join(closed, "owner_id").groupBy("stage_id").agg(
        percent_or_null(F.count_if("won"), F.count(F.lit(1))).alias("win_rate")
    )
    groups = campaign_groups(campaigns).withColumnRenamed("campaign_id", "uf_crm_campaign_code")
    counts = (
        funnel.where(F.col("sort") < SORT_HIGH)
        .join(groups, "uf_crm_campaign_code", "left")
        .groupBy("camp_level2", "stage_id", "sort")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum(F.coalesce("opportunity", F.lit(0.0))).alias("value"))
    )
    expected = lambda name: F.col(name) * F.col("win_rate") / F.lit(100.0)
    return counts.join(rates, "stage_id", "left").select(
        "camp_level2", "stage_id", "sort", "deals", "value", "win_rate", expected("deals").alias("expected_orders"), expected("value").alias("expected_value")
    )
