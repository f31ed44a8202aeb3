"""Command line for the scheduled jobs.

    python -m tillroll refresh  --source DIR --out DIR [--dashboard-tables]
    python -m tillroll load     --source DIR --out DIR [--rebuild]
    python -m tillroll convert  --source DIR --out DIR [--no-live]
    python -m tillroll rfm      --source DIR --out DIR [--approximate]
    python -m tillroll append   --source DIR --live PATH --day YYYY-MM-DD --seed N
    python -m tillroll stream-daily --landing DIR --base-daily DIR --out DIR
                                    --checkpoint DIR [--interval "30 seconds"]

``--source`` is the folder holding the two workbook sheets and the live feed
as Parquet.  Under spark-submit the cluster's settings apply; run locally, a
``local[*]`` session is created.
"""

from __future__ import annotations

import argparse

from tillroll.plans import jobs, upkeep
from tillroll.session import build_session
from tillroll.sources import RetailSource


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("--master", default=None, help="Spark master (default: cluster's)")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "convert", "rfm"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--no-live", action="store_true")
        p.add_argument("--approximate", action="store_true")
        p.add_argument("--dashboard-tables", action="store_true",
                       help="also write revenue per (day, country) for dashboards")
    p = sub.add_parser("load", help="add newly landed live files to the stored tables")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--rebuild", action="store_true", help="build all tables anew first")
    p = sub.add_parser("append")
    p.add_argument("--source", required=True)
    p.add_argument("--live", required=True)
    p.add_argument("--day", required=True)
    p.add_argument("--seed", type=int, required=True)
    p = sub.add_parser("stream-daily")
    for opt in ("--landing", "--base-daily", "--out", "--checkpoint"):
        p.add_argument(opt, required=True)
    p.add_argument("--interval", default="30 seconds")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "stream-daily":
        from tillroll import streaming
        streaming.start_daily_revenue(spark, args.landing, args.base_daily, args.out,
                                      args.checkpoint, available_now=False,
                                      interval=args.interval).awaitTermination()
        return
    src = RetailSource.in_folder(args.source, with_live=not getattr(args, "no_live", False))
    if args.command == "refresh":
        jobs.refresh_tables(spark, src, args.out).show()
        if args.dashboard_tables:
            jobs.write_daily_by_country(spark, jobs.read_clean(spark, args.out), args.out)
    elif args.command == "load":
        if args.rebuild:
            upkeep.rebuild(spark, src, args.out)
        else:
            upkeep.load_new_lines(spark, src, args.out)
    elif args.command == "convert":
        jobs.convert(spark, src, args.out).agg({"d": "count"}).show()
    elif args.command == "rfm":
        jobs.write_rfm(spark, src, args.out, args.approximate).groupBy("Segment").count().show()
    elif args.command == "append":
        live = jobs.append_live_batch(spark, src.with_live(args.live), args.day, args.seed)
        print(f"live table now holds {live.count()} rows")


if __name__ == "__main__":
    main()
