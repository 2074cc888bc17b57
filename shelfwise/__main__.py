"""Command line: run one job over a table location.

    python -m shelfwise list
    python -m shelfwise run hero_bundle_scores /data/retail --out /reports/bundles --format csv
    python -m shelfwise run monthly_growth /data/retail --show 20

Without ``--master`` the session comes from the environment (for example
``spark-submit``); ``--master local[8]`` starts a local one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import jobs
from shelfwise.session import OUTPUT_CONF, ensure_checkpoint_dir, local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("location", help="folder holding <table>.parquet for each table")
    run.add_argument("--out", help="write the result to this new folder (it must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="start a local session, e.g. local[8]")
    run.add_argument("--artefacts", help="folder for the job's own tables and reports")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if args.master:
        cores = args.master.removeprefix("local[").removesuffix("]")
        spark = local_session(int(cores) if cores.isdigit() else 8)
    else:
        spark = SparkSession.builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    if args.artefacts:
        spark.conf.set(OUTPUT_CONF, args.artefacts)
    result = registry[args.job](spark, args.location)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
