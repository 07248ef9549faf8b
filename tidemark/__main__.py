"""Command line: run one job over a folder of landed tables.

    python -m tidemark list
    python -m tidemark run medallion_refresh --source /landing/raw --lake /shared/lake
    python -m tidemark run sales_trend --source /landing/raw --out /shared/reports/sales_trend
    python -m tidemark explain top_products --source /landing/raw

`--out` writes the job's result as Parquet (a new folder); without it the
result is shown. `explain` prints the formatted physical plan (jobs that
write still write their tables first). Intermediate tables of the run are
deleted at its end. Spark settings come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.jobs import JOBS
from tidemark.session import build_session
from tidemark.sources.staging import drop_staged


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True, help="folder holding the landed tables as <name>.parquet")
    run.add_argument("--lake", help="lake root for the tables jobs write (spark.tidemark.lake.dir)")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--master", help="Spark master when not launched by spark-submit")
    explain = sub.add_parser("explain", help="print a job's formatted physical plan")
    explain.add_argument("job", choices=sorted(JOBS))
    explain.add_argument("--source", required=True)
    explain.add_argument("--lake")
    explain.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    conf = {"spark.tidemark.lake.dir": args.lake} if args.lake else {}
    spark = build_session(args.master or "local[*]", f"tidemark-{args.job}", **conf)
    try:
        result = JOBS[args.job](spark, args.source)
        if args.command == "explain":
            result.explain("formatted")
            return 0
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
        # A summary of stages tells a scheduler that one of them failed.
        return int({"stage", "status"} <= set(result.columns) and bool(result.where("status = 'failed'").count()))
    finally:
        drop_staged(spark)


if __name__ == "__main__":
    sys.exit(main())
