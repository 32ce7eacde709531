"""Streaming jobs: same result as the batch job, across restarts, late and repeated rows."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from crmlens import jobs
from crmlens.plans import reference_sql
from crmlens.sources.tables import CrmTables
from crmlens.streaming import jobs as stream_jobs
from crmlens.streaming import latest_stage
from crmlens.streaming.sources import table_stream
from tests.compare import assert_same, duck, normalised, spark_rows


def split_table(src_folder: str, name: str, dest: str, parts: int, reverse: bool = False) -> list:
    """Cut a table into ``parts`` chunks (optionally last rows first) with their future file paths."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(dest, exist_ok=True)
    return [(os.path.join(dest, f"part-{i:03d}.parquet"), chunk) for i, chunk in enumerate(chunks)]


def write_files(pairs):
    for path, chunk in pairs:
        pq.write_table(chunk, path)


def test_latest_deal_stage_stream_any_order(spark, odd, tmp_path):
    t = CrmTables(spark, odd)
    folders = {}
    pairs = []
    for name, reverse in (("deals", True), ("contact_phones", False), ("stage_history", True)):
        folders[name] = str(tmp_path / name)
        pairs.append(split_table(odd, name, folders[name], 3, reverse=reverse))
    table, work, ckpt = (str(tmp_path / n) for n in ("table", "work", "ckpt"))

    def run():
        latest_stage.latest_deal_stage_streams(
            table_stream(spark, folders["deals"], t.deals.schema, max_files_per_trigger=1),
            table_stream(spark, folders["contact_phones"], t.contact_phones.schema, max_files_per_trigger=1),
            table_stream(spark, folders["stage_history"], t.stage_history.schema, max_files_per_trigger=1),
            t.crm_stages, table, work, ckpt,
        )

    # Moves and phones arrive before most deals.
    write_files(pairs[2][:2] + pairs[1][:2] + pairs[0][:1])
    run()
    write_files(pairs[0][1:] + pairs[1][2:] + pairs[2][2:])
    run()
    assert_same(latest_stage.read_latest_deal_stage(spark, table), duck(odd), reference_sql("latest_deal_stage"))


def test_campaign_orders_stream_exactly_once(spark, odd, tmp_path):
    t = CrmTables(spark, odd)
    src = str(tmp_path / "s")
    parts = split_table(odd, "shipments", src, 5)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        q = stream_jobs.campaign_orders_stream(
            table_stream(spark, src, t.shipments.schema, max_files_per_trigger=2),
            t.campaigns, t.deals, t.leads, out, ckpt,
        )
        q.awaitTermination()

    write_files(parts[:2])
    run()
    run()  # a restart with nothing new adds nothing
    write_files(parts[2:])
    run()
    result = spark.read.schema("phone string, current_order_date timestamp_ntz").parquet(out)
    assert_same(result, duck(odd), reference_sql("campaign_orders"))


@pytest.mark.parametrize(
    "name,batch",
    [
        ("stream_funnel_milestones", "deal_funnel_milestones"),
        ("stream_latest_deal_stage", "latest_deal_stage"),
        ("stream_weekly_conversion", "weekly_conversion"),
        ("stream_campaign_orders", "campaign_orders"),
    ],
)
def test_stream_entry_points_match_batch(spark, tiny, name, batch):
    streamed = normalised(spark_rows(getattr(jobs, name)(spark, tiny)))
    batched = normalised(spark_rows(getattr(jobs, batch)(spark, tiny)))
    assert streamed == batched


def test_latest_deal_stage_streams_follow_each_change(spark, tmp_path):
    # Made-up CRM rows arriving in three batches.
    D = dt.datetime
    stages = spark.createDataFrame(
        [(1, 11, "DEAL_STAGE_11", "L2 need", "S40", 40), (2, 11, "DEAL_STAGE_11", "L5 advice", "S70", 70),
         (3, 11, "DEAL_STAGE_11", "L8 won", "S100", 100), (4, 12, "DEAL_STAGE_12", "other", "S40", 40)],
        "id bigint, category_id bigint, entity_id string, name string, status_id string, sort bigint",
    )
    deal_schema = "id bigint, category_id bigint, contact_id bigint, date_create timestamp_ntz"
    phone_schema = "id bigint, entity_id string, element_id bigint, type_id string, value string"
    move_schema = "id bigint, owner_id bigint, created_time timestamp_ntz, stage_id string"
    folders = {n: str(tmp_path / n) for n in ("deals", "phones", "moves")}
    for f in folders.values():
        os.makedirs(f)
    table, work, ckpt = str(tmp_path / "table"), str(tmp_path / "work"), str(tmp_path / "ckpt")

    def add(name, rows, schema, part):
        spark.createDataFrame(rows, schema).toPandas().to_parquet(
            os.path.join(folders[name], f"p{part}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True
        )

    def run():
        latest_stage.latest_deal_stage_streams(
            table_stream(spark, folders["deals"], spark.createDataFrame([], deal_schema).schema),
            table_stream(spark, folders["phones"], spark.createDataFrame([], phone_schema).schema),
            table_stream(spark, folders["moves"], spark.createDataFrame([], move_schema).schema),
            stages, table, work, ckpt,
        )
        return {r.phone: r.stage_name for r in latest_stage.read_latest_deal_stage(spark, table).collect()}

    # Batch 1: a move before its deal, two same-day deals of contact 100, an empty phone value.
    add("moves", [(1, 10, D(2024, 1, 2), "S40"), (2, 11, D(2024, 1, 2), "S70")], move_schema, 1)
    add("deals", [(11, 11, 100, D(2024, 1, 1, 8))], deal_schema, 1)
    add("phones", [(1, "CONTACT", 100, "PHONE", "0911"), (2, "CONTACT", 100, "PHONE", "")], phone_schema, 1)
    assert run() == {"0911": "L5 advice"}
    # Batch 2: deal 10 arrives (same day, lower id: deal 11 stays newest); deal 11 advances; a
    # deal of another category; a second phone for contact 100.
    add("deals", [(10, 11, 100, D(2024, 1, 1, 9)), (12, 12, 100, D(2024, 3, 1))], deal_schema, 2)
    add("moves", [(3, 11, D(2024, 1, 5), "S100"), (4, 12, D(2024, 3, 2), "S40")], move_schema, 2)
    add("phones", [(3, "CONTACT", 100, "PHONE", "0922")], phone_schema, 2)
    assert run() == {"0911": "L8 won", "0922": "L8 won"}
    # Batch 3: a newer, less advanced funnel deal wins.
    add("deals", [(13, 11, 100, D(2024, 2, 1))], deal_schema, 3)
    add("moves", [(5, 13, D(2024, 2, 2), "S40")], move_schema, 3)
    assert run() == {"0911": "L2 need", "0922": "L2 need"}


def test_latest_deal_stage_keeps_its_state_in_plain_aggregates(spark, tiny, tmp_path):
    """Python code that is called once for each deal and contact takes hours on a whole CRM."""
    t = CrmTables(spark, tiny)
    streams = []
    for name in ("deals", "contact_phones", "stage_history"):
        write_files(split_table(tiny, name, str(tmp_path / name), 1))
        streams.append(table_stream(spark, str(tmp_path / name), t.table(name).schema))
    queries = latest_stage.latest_deal_stage_streams(*streams, t.crm_stages, *(str(tmp_path / n) for n in ("table", "work", "ckpt")))
    assert [[o["operatorName"] for o in q.lastProgress["stateOperators"]] for q in queries] == [["stateStoreSave"]] * 3


def test_overdue_leads_stream_any_order_and_restart(spark, odd, tmp_path):
    """Calls before their leads, repeated files, and a stop in between give the list of the whole tables."""
    t, table, ckpt = CrmTables(spark, odd), str(tmp_path / "table"), str(tmp_path / "ckpt")
    folders = {name: str(tmp_path / name) for name in ("leads", "calls")}
    leads = split_table(odd, "leads", folders["leads"], 4, reverse=True)
    calls = split_table(odd, "calls", folders["calls"], 5, reverse=True)
    calls.append((os.path.join(folders["calls"], "part-999.parquet"), calls[0][1]))

    def run():
        streams = [table_stream(spark, folders[n], t.table(n).schema, max_files_per_trigger=2) for n in ("leads", "calls")]
        stream_jobs.overdue_leads_stream(*streams, table, ckpt).awaitTermination()
        return stream_jobs.read_overdue_leads(spark, table)

    write_files(calls[:4] + leads[:1])
    first = {r.lead_id for r in run().collect()}
    write_files(leads[1:])
    run()
    write_files(calls[4:])
    last = run()
    assert_same(last, duck(odd), reference_sql("stream_overdue_leads"))
    assert first - {r.lead_id for r in last.collect()}  # late calls took leads off the list
