"""Command line: run one job over a folder of raw tables.

    python -m matchmart <job> <table-folder> [--master local[8]] [--show 20] [--out PATH]

``--out`` writes the result as Parquet; otherwise the first rows are shown.
``python -m matchmart --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from matchmart import jobs
from matchmart.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name != "relations")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchmart")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error(f"unknown job or missing table folder; jobs: {', '.join(job_names())}")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job == "quality_report":
        from matchmart.operators.quality import DataQualityError, assert_passed
        try:
            assert_passed(result)
        except DataQualityError as exc:
            print(exc)
            return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
