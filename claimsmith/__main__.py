"""Run one job of ``claimsmith.runs`` from the command line and write its result as Parquet.

    spark-submit --py-files claimsmith.zip claimsmith/__main__.py payer_metrics \\
        s3://bucket/tables s3://bucket/out/payer_metrics
    python -m claimsmith --list

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect

from claimsmith import runs
from claimsmith.session import build_session


def jobs() -> dict:
    """The jobs of ``claimsmith.runs``: public functions taking ``(spark, tables_dir)``."""
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
            if fn.__module__ == runs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m claimsmith", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--shuffle-bytes", type=int, default=None,
                        help="largest expected shuffle, to size shuffle partitions")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"claimsmith-{args.job}", shuffle_bytes=args.shuffle_bytes)
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
