"""Command line for the batch and incremental jobs.

    spark-submit airprox/cli.py daily  --minutes ROOT --airports FILE --day 2021-03-06 --store STORE
    spark-submit airprox/cli.py detect --tables FOLDER --out PATH
    spark-submit airprox/cli.py stream --arrivals ROOT --airports FILE --store STORE --checkpoint PATH

``python -m airprox.cli ...`` works as well with a local master.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="airprox", description="Aircraft encounter detection on Spark.")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily", help="detect one UTC day of minute files and store it")
    d.add_argument("--minutes", required=True, help="root of YYYY-MM-DD/YYYY-MM-DD-HHMMZ.json files")
    d.add_argument("--airports", required=True, help="airport JSON Lines file")
    d.add_argument("--day", required=True, help="UTC day, YYYY-MM-DD (unpadded accepted)")
    d.add_argument("--store", required=True, help="root of the encounter store")

    t = sub.add_parser("detect", help="detect encounters from the Parquet tables")
    t.add_argument("--tables", required=True, help="folder with aircraft_reports and airports Parquet")
    t.add_argument("--out", required=True, help="output folder (must not exist)")

    s = sub.add_parser("stream", help="detect encounters from arrival folders as files arrive")
    s.add_argument("--arrivals", required=True, help="root of <yyyyMMddHHmmss>/<date>/<file>.json")
    s.add_argument("--airports", required=True, help="airport JSON Lines file")
    s.add_argument("--store", required=True, help="root of the incremental store")
    s.add_argument("--checkpoint", required=True, help="streaming checkpoint location")
    s.add_argument("--once", action="store_true", help="process what has arrived and stop")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from airprox.functions.timefmt import parse_day
    from airprox.session import build_session

    if args.command == "daily":
        parse_day(args.day)  # a bad date fails before Spark starts
    spark = build_session(args.master, app_name=f"airprox-{args.command}")

    if args.command == "daily":
        from airprox.plans.daily import run_day

        audit = run_day(spark, args.minutes, args.airports, args.day, args.store)
        for row in audit.groupBy("status").count().orderBy("status").collect():
            print(f"{row['status']}: {row['count']}")
    elif args.command == "detect":
        from airprox.plans.table_queries import encounters

        encounters(spark, args.tables).write.mode("errorifexists").partitionBy("event_date").parquet(args.out)
    else:
        from airprox.sources.airports import load_airports
        from airprox.streaming.detect import start_file_detection

        airports = load_airports(spark, args.airports).accepted
        query = start_file_detection(
            spark, args.arrivals, airports, args.store, args.checkpoint, available_now=args.once
        )
        query.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
