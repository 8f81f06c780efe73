"""Command line: list the jobs, run one over a folder of raw tables, or run the daily job.

    python -m storeledger list
    python -m storeledger run mart_daily_revenue /data/shop --show 20
    python -m storeledger run fact_orders /data/shop --out /data/out/fact_orders
    python -m storeledger daily /data/shop --as-of 2025-12-31
    python -m storeledger daily /data/csv_drop --format csv     # <table>.csv files with a header

``daily`` exits with status 1 when a table failed to load or a data test
failed (nothing is exported then).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from storeledger import jobs
from storeledger.plans.build import last_run_failed, warehouse_build
from storeledger.session import build_session
from storeledger.sources.load import folder_manifest
from storeledger.sources.warehouse import Warehouse


#: Jobs that report failures as rows, and what marks such a row; ``run`` then exits with 1.
FAILED_ROWS = {"test_suite": "status = 'FAIL'", "raw_load": "load_status = 'FAILED'", "csv_landing_load": "load_status = 'FAILED'"}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "shop_model"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storeledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (when --out is not given)")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    daily = sub.add_parser("daily", help="load, stage, model, test, export and report")
    daily.add_argument("source_dir")
    daily.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    daily.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the raw files")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:32} {doc}")
        return 0

    spark = build_session(args.master)
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.source_dir)
        if args.job in FAILED_ROWS:
            result = result.cache()  # a few dozen rows, read again for the exit code
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        if args.job == "warehouse_build":
            return int(last_run_failed(Warehouse.for_source(spark, args.source_dir, args.job)))
        return int(args.job in FAILED_ROWS and not result.where(FAILED_ROWS[args.job]).isEmpty())

    warehouse = Warehouse.for_source(spark, args.source_dir)
    manifest = folder_manifest(args.source_dir, args.format)
    outcome = warehouse_build(spark, manifest, warehouse, as_of=args.as_of)
    outcome.tables.show(20, truncate=False)
    print(outcome.message)
    return 0 if outcome.ok else 1


if __name__ == "__main__":
    sys.exit(main())
