"""Run one job by name over a data folder and print its first rows.

    python -m branchpulse branch_ranking /data/reviews
    python -m branchpulse daily_review_run /data/reviews --store /data/store --day 2025-01-06
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from branchpulse.plans import (collection, daily, dashboards, enrichment, landing_jobs, similarity_jobs, star_by_day,
                               star_jobs, text_prep, topic_jobs)
from branchpulse.session import build_session

MODULES = [dashboards, text_prep, star_jobs, star_by_day, collection, landing_jobs, enrichment, topic_jobs, similarity_jobs,
           daily]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="branchpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. branch_ranking")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--store", help="folder that keeps the job's tables (default: a new scratch folder)")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="landing day to process, e.g. 2025-01-06")
    args = parser.parse_args()
    job = find_job(args.job)
    options = {name: value for name, value in (("store", args.store), ("day", args.day)) if value is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{' or --'.join(sorted(unknown))}")
    spark = build_session(args.master)
    job(spark, args.root, **options).show(args.rows, truncate=60)
    spark.stop()


if __name__ == "__main__":
    main()
