"""Command line: run one warehouse job over a folder of extracts.

    python -m goldvein JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

The result is written as Parquet to ``--out`` (a new folder), or shown.
``python -m goldvein --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from goldvein import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="goldvein", description="Run a sales warehouse job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. report_customers")
    parser.add_argument("source_dir", nargs="?", help="folder holding the six extracts")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    catalogue = available_jobs()
    if args.list or not args.job:
        for name in sorted(catalogue):
            doc = (inspect.getdoc(catalogue[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalogue or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR (see --list)")

    from goldvein.session import build_session

    spark = build_session(args.master)
    result = catalogue[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
