"""Run one job from the command line.

    python -m starforge JOB SOURCE_DIR [--loaded-at "2027-01-01 00:00:00"] [--as-of 2027-01-01]
                        [--warehouse ROOT] [--output PATH | --show N]

or the same arguments after ``spark-submit starforge/__main__.py``. JOB is a
name from ``starforge.jobs`` or ``starforge.streaming.jobs``; its result is
written as Parquet to ``--output`` or printed. The exit status is 1 when
``retype_birthdate`` refuses because of the rows it returns.
"""

from __future__ import annotations

import argparse
import sys

from starforge import jobs
from starforge.plans.context import AS_OF_CONF, LOADED_AT_CONF, WAREHOUSE_CONF
from starforge.session import build_session
from starforge.streaming import jobs as stream_jobs

# Jobs that did nothing if they return rows: those that stood in the way.
REFUSING_JOBS = {"retype_birthdate"}


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            value = getattr(module, name)
            code = getattr(value, "__code__", None)
            if not name.startswith("_") and code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                found[name] = value
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="starforge", description="Run one warehouse job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder holding one Parquet file or folder per raw extract")
    parser.add_argument("--loaded-at", help="load time stamped on written rows (yyyy-MM-dd HH:mm:ss)")
    parser.add_argument("--as-of", help="as-of date for future-date rules (yyyy-MM-dd)")
    parser.add_argument("--warehouse", help="root folder of the warehouse tables")
    parser.add_argument("--output", help="write the job's result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"starforge-{args.job}")
    for key, value in ((LOADED_AT_CONF, args.loaded_at), (AS_OF_CONF, args.as_of), (WAREHOUSE_CONF, args.warehouse)):
        if value:
            spark.conf.set(key, value)
    result = known[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return int(args.job in REFUSING_JOBS and not result.isEmpty())


if __name__ == "__main__":
    sys.exit(main())
