"""Command line: ``python -m lakeshore <command> ...``.

    pipeline  --extracts DIR [--root DIR] [--prefix P] [--format parquet|csv]
        Run landing, bronze, silver with quarantine and gold; print the audit rows.
    stream-orders --landing DIR --root DIR [--prefix P] [--every "1 minute"]
        Keep bronze, silver/quarantine and daily sales current from arriving order
        files (without --every: load what has arrived, then stop).
"""

from __future__ import annotations

import argparse

from lakeshore.plans.pipeline import medallion_pipeline
from lakeshore.session import build_session
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse
from lakeshore.streaming import orders
from lakeshore.streaming.runner import AVAILABLE_NOW


def _lake(spark, args) -> Lakehouse:
    return Lakehouse(spark, args.root, args.prefix) if args.root else Lakehouse.fresh(spark)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeshore")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("pipeline")
    run.add_argument("--extracts", required=True)
    run.add_argument("--root")
    run.add_argument("--prefix", default="")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    stream = sub.add_parser("stream-orders")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--root", required=True)
    stream.add_argument("--prefix", default="")
    stream.add_argument("--every")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "pipeline":
        lake = _lake(spark, args)
        medallion_pipeline(lake, Extracts(spark, args.extracts, args.format)).show(truncate=False)
        print(f"lakehouse: {lake.root}")
        return
    lake = _lake(spark, args)
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    orders.stream_orders_to_bronze(spark, args.landing, lake, trigger)
    orders.stream_silver_orders(spark, args.landing, lake, trigger)
    orders.stream_daily_sales(spark, args.landing, lake, trigger)
    if args.every:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
