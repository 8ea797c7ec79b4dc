"""Run one job from the command line.

    python -m edupanel facilities.facility_indicator_report /data/edu --out /data/reports/facilities
    python -m edupanel exams.mean_by_year_band /data/edu --show 20

The job is ``<module>.<function>`` of ``edupanel.plans``; it is called as
``function(spark, data_dir)`` and its result is written as Parquet to
``--out`` (a new folder) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from edupanel.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m edupanel", description="Run one edupanel job.")
    parser.add_argument("job", help="<module>.<function> in edupanel.plans, e.g. facilities.facility_indicator_report")
    parser.add_argument("data_dir", help="folder with one Parquet file or folder per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="shuffle width (default: the session's own)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"edupanel.plans.{module_name}"), function_name)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
