"""Command line: run one named job over a raw extract.

    python -m parcelwise delay_impact_on_reviews /data/raw --show
    python -m parcelwise train_delay_model /data/raw --out /data/results/leaderboard
"""

from __future__ import annotations

import argparse

from parcelwise.plans.registry import JOBS
from parcelwise.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="parcelwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("raw_dir", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"parcelwise-{args.job}")
    df = JOBS[args.job](spark, args.raw_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
