"""Command-line runner: ``python -m tickvault``.

    python -m tickvault list
    python -m tickvault run QUERY --data DIR --out PATH [--format parquet] [--mode overwrite]
        [--year Y --month M [--day D]]

``run`` executes one named query over the tables under ``--data`` and writes
its result to ``--out``. Submit it with ``spark-submit`` to run on a cluster;
the session picks up the cluster's settings, and ``spark.checkpoint.dir`` must
name shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tickvault.plans import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickvault")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="overwrite")
    for name in ("year", "month", "day"):
        run.add_argument(f"--{name}", type=int, help="for queries on one month or day")
    args = parser.parse_args(argv)

    queries = catalog()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")

    chosen = {k: getattr(args, k) for k in ("year", "month", "day") if getattr(args, k) is not None}
    known = inspect.signature(queries[args.query]).parameters
    if "day" in known and chosen:
        if len(chosen) < 3:
            parser.error("give --year, --month and --day together")
        chosen = {"day": dt.date(**chosen)}
    if not set(chosen) <= set(known):
        parser.error(f"{args.query} doesn't take {', '.join(sorted(set(chosen) - set(known)))}")

    from pyspark.sql import SparkSession

    from tickvault.session import apply_job_settings

    spark = SparkSession.builder.appName(f"tickvault-{args.query}").getOrCreate()
    apply_job_settings(spark)
    result = queries[args.query](spark, args.data, **chosen)
    result.write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
