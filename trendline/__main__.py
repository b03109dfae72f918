"""Run one query by name over a folder of stored tables.

    python -m trendline weekly_top_categories /data/tables --show 20
    python -m trendline daily_video_metrics /data/tables --out /data/reports/metrics
    python -m trendline daily_ingest /data/landed --store /data/tables --show 20
    python -m trendline daily_top_posts /data/tables --as-of 2024-04-02 --show 6
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from trendline.catalog import QUERIES
from trendline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendline")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("root", help="folder holding <table>.parquet datasets")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run date of a report, as YYYY-MM-DD")
    parser.add_argument("--store", dest="store_root", help="folder of the tables that a load writes to")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None)
    parser.add_argument("--cluster", action="store_true",
                        help="size scan splits and shuffles for a large cluster")
    args = parser.parse_args(argv)
    job = QUERIES[args.query]
    options = {name: value for name in ("as_of", "store_root") if (value := getattr(args, name)) is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.query} takes no {name.replace('_', ' ')}")
    spark = build_session(f"trendline-{args.query}", master=args.master, cluster=args.cluster)
    result = job(spark, args.root, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
