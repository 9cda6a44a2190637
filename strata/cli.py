"""Command-line entry point: run one job over a source folder and write or show its result.

    python -m strata refresh_warehouse /data/extracts \\
        --as-of "2025-01-01 00:00:00" --warehouse /shared/warehouse --output /shared/reports/refresh

    spark-submit --py-files strata.zip strata/cli.py customer_report /data/extracts

Without ``--output`` the first rows are shown. Spark settings (master,
``spark.checkpoint.dir`` and so on) come from spark-submit or the
environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from strata import jobs
from strata.plans.warehouse import AS_OF_CONF
from strata.session import build_session
from strata.sources.readers import SOURCE_FORMAT_CONF
from strata.sources.storage import WAREHOUSE_CONF


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description="Run a warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the extracts as <name>.parquet or <name>.csv")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the extracts")
    parser.add_argument("--as-of", help="run time, YYYY-MM-DD HH:MM:SS (default: now)")
    parser.add_argument("--warehouse", help="root folder of stored layers and stream checkpoints")
    parser.add_argument("--output", help="write the job's result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    extra = {SOURCE_FORMAT_CONF: args.format}
    if args.as_of:
        extra[AS_OF_CONF] = args.as_of
    if args.warehouse:
        extra[WAREHOUSE_CONF] = args.warehouse
    spark = build_session(app_name=f"strata-{args.job}", extra=extra)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
