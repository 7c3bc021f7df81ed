"""Command line: run one job over a dataset folder, or the full refresh.

    python -m orderlake jobs
    python -m orderlake job revenue_by_restaurant --data /data/orders --show 20
    python -m orderlake job hourly_pattern --data /data/orders --out /reports/hourly
    python -m orderlake refresh --data /data/orders --database orders --root /lake/orders
    python -m orderlake reports --database orders --root /lake/orders
    python -m orderlake ingest --data /data/orders --database orders --root /lake/orders

The same module runs under ``spark-submit`` with the package on the Python path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlake.plans import jobs, refresh
from orderlake.session import build_session
from orderlake.sources import files
from orderlake.sources.datasets import Datasets
from orderlake.sources.messages import (
    FileMessageSource,
    KafkaSource,
    MessageSource,
    read_messages,
)
from orderlake.sources.tables import Lake
from orderlake.streaming import streams


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")

    job = sub.add_parser("job", help="run one job over a dataset folder")
    job.add_argument("name", choices=job_names())
    job.add_argument("--data", required=True, help="folder holding the order datasets")
    job.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    job.add_argument("--out", help="also write the result here as Parquet (must not exist)")
    job.add_argument("--database", help="catalog database of the lake that a writing job writes to")
    job.add_argument("--root", help="shared folder of that lake")
    job.add_argument("--format", default="parquet", help="table format (parquet or delta)")

    ref = sub.add_parser("refresh", help="run bronze, silver, gold and the checks")
    ref.add_argument("--data", required=True, help="folder holding bulk_orders and the lookups")
    ref.add_argument("--database", required=True, help="catalog database of the lake")
    ref.add_argument("--root", required=True, help="shared folder of the lake")
    ref.add_argument("--format", default="parquet", help="table format (parquet or delta)")
    ref.add_argument("--bootstrap-servers", help="broker to subscribe to instead of files")
    ref.add_argument("--topic", default="order-events")
    ref.add_argument("--username")
    ref.add_argument("--password-file", help="file that holds the broker password")
    ref.add_argument("--json-arrays", action="store_true",
                     help="bulk_orders and the lookups are <name>.json files of one array each")

    live = sub.add_parser("ingest", help="land and stage orders every 30 seconds until stopped")
    reports = sub.add_parser("reports", help="write the reports from a lake's gold tables")
    for part in (live, reports):
        part.add_argument("--database", required=True, help="catalog database of the lake")
        part.add_argument("--root", required=True, help="shared folder of the lake")
        part.add_argument("--format", default="parquet", help="table format (parquet or delta)")
    live.add_argument("--data", required=True, help="folder holding bulk_orders")
    live.add_argument("--bootstrap-servers", help="broker to subscribe to instead of files")
    live.add_argument("--topic", default="order-events")
    live.add_argument("--username")
    live.add_argument("--password-file", help="file that holds the broker password")
    return p


def _messages(args: argparse.Namespace, spark: SparkSession) -> MessageSource:
    """The broker that the arguments name, or the message files of the data folder."""
    if not args.bootstrap_servers:
        return FileMessageSource(Datasets(spark, args.data).stream_path("order_messages"))
    password = None
    if args.password_file:
        with open(args.password_file, encoding="utf-8") as file:
            password = file.read().rstrip("\r\n")
    return KafkaSource(args.bootstrap_servers, args.topic, args.username, password)


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0
    if args.command == "job" and (args.database or args.root):
        if not (args.database and args.root):
            parser.error("--database and --root go together")
        if "lake" not in inspect.signature(getattr(jobs, args.name)).parameters:
            parser.error(f"{args.name} writes no tables, so it takes no lake")
    spark = build_session()
    if args.command == "job":
        target = {}
        if args.database:
            target["lake"] = Lake(spark, args.database, args.root, args.format)
        df = getattr(jobs, args.name)(spark, args.data, **target)
        if args.out:
            df.write.parquet(args.out)
        if args.show:
            df.show(args.show, truncate=False)
        return 0
    lake = Lake(spark, args.database, args.root, args.format)
    if args.command == "reports":
        refresh.refresh_reports(lake).show(truncate=False)
        return 0
    if args.command == "ingest":
        bulk = Datasets(spark, args.data).read("bulk_orders")
        files.load_bulk_orders(lake, bulk, only_if_absent=True)
        streams.start_ingest(read_messages(spark, _messages(args, spark)), lake)
        spark.streams.awaitAnyTermination()
        return 0
    fmt = "json" if args.json_arrays else "parquet"
    datasets = Datasets(spark, args.data, fmt, multiline=args.json_arrays)
    config = refresh.RefreshConfig(datasets, _messages(args, spark))
    checks = refresh.run_refresh(lake, config).collect()  # one row per check
    for check in checks:
        print(*check, sep="\t")
    return 0 if all(c["passed"] for c in checks) else 1


if __name__ == "__main__":
    sys.exit(main())
