"""Command line: run a job over a folder of tables and write its result.

    python -m crmlens list
    python -m crmlens run <job> <tables folder> <output path> [--format parquet|csv]
    python -m crmlens assign <phone sheet> <tables folder> <output folder>
    python -m crmlens extract-orders <tables folder> <output folder> [--format parquet|csv|xlsx]

Under ``spark-submit`` the cluster's session settings apply; run directly,
a local session is used.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from crmlens import jobs
from crmlens.plans import assignment, shipments
from crmlens.session import RECOMMENDED_CONF, local_session
from crmlens.sources.tables import CrmTables


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _session() -> SparkSession:
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return local_session()
    # Started by spark-submit: the submitted master and settings apply.
    builder = SparkSession.builder
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crmlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    assign = sub.add_parser("assign", help="assign the phones of a sheet to campaigns")
    assign.add_argument("sheet")
    assign.add_argument("tables")
    assign.add_argument("output")
    extract = sub.add_parser("extract-orders", help="export the demo campaign's paid orders")
    extract.add_argument("tables")
    extract.add_argument("output")
    extract.add_argument("--format", choices=("parquet", "csv", "xlsx"), default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = _session()
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.tables)
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    elif args.command == "assign":
        manifest, counts = assignment.run_assignment(spark, args.sheet, args.tables, args.output)
        for row in manifest:
            print(f"written {row.path} ({row.rows} rows)")
        for (dimension, value), n in sorted(counts.items()):
            print(f"{dimension:6} {value:10} {n}")
    else:
        t = CrmTables(spark, args.tables)
        path = shipments.export_campaign_orders(t.shipments, t.campaigns, t.deals, t.leads, args.output, fmt=args.format)
        print(f"written to {path}" if path else "no paid orders for the campaign; nothing written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
