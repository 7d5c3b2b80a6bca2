"""Run one job from the command line.

    python -m loglens list
    python -m loglens run cdn_top_videos /data/logs [--master local[8]] [--rows 20] [--out DIR]

``--out`` writes the result as Parquet instead of printing its first rows.
"""

from __future__ import annotations

import argparse

from loglens.catalog import JOBS
from loglens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--out", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in JOBS.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(f"loglens-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
