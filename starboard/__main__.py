"""Command line: run one job over a folder of review tables, or the whole report.

    python -m starboard <job> <data_dir> [--set NAME=VALUE ...] [--show N] [--out PATH] [--master URL]
    python -m starboard report <corpus.jsonl or corpus.parquet> --out FOLDER

Lists the jobs with ``python -m starboard --list``.  ``--set`` gives a job's own
parameters, such as ``k=20``, ``years=2010,2018`` or ``path=/tables/summary``.  ``--out`` writes the
result as Parquet (replacing PATH); otherwise the first N rows are shown.
Streaming jobs are started from Python (see ``starboard.streaming``).
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys

from starboard.config import build_session
from starboard.jobs import JOBS
from starboard.plans.report import write_report


def _option(text: str) -> tuple[str, object]:
    """``k=20`` as a number, ``years=2010,2018`` as a pair, anything else as text."""
    name, _, value = text.partition("=")
    numbers = [float(v) if "." in v else int(v) for v in value.split(",") if re.fullmatch(r"-?\d+(\.\d+)?", v)]
    if name == "reviewer_id" or len(numbers) != value.count(",") + 1:
        return name, value
    return name, numbers[0] if len(numbers) == 1 else tuple(numbers)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starboard")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with <table>.parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job == "report" and args.data_dir and args.out:
        spark = build_session(args.master)
        for name in write_report(spark, args.data_dir, args.out):
            print(f"{args.out.rstrip('/')}/{name}")
        spark.stop()
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    options = dict(_option(text) for text in args.set)
    unknown = set(options) - set(inspect.signature(JOBS[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
