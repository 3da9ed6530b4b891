"""Run a fleet job by name.

    python -m velofleet list
    python -m velofleet <job> <table_root> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first ``--show`` rows are printed; with it the result is written as
Parquet. ``refresh`` runs the whole pipeline into a store folder, taking feed lines from the
feed tables or, with ``--csv-<feed> FOLDER``, from delivered CSV files:

    python -m velofleet refresh <table_root> --out STORE_FOLDER [--csv-ride FOLDER] ...
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import catalog
from .plans.refresh import refresh
from .schemas import FEEDS
from .sources.csv_feed import read_delivered_files
from .session import build_session


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velofleet")
    parser.add_argument("job")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    for feed in FEEDS:
        parser.add_argument(f"--csv-{feed}", help=f"folder of delivered {feed} CSV files")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(sorted(jobs())))
        return 0
    if not args.root:
        parser.error("a table root is required")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job == "refresh":
        if not args.out:
            parser.error("refresh needs --out STORE_FOLDER")
        frames = {
            name: read_delivered_files(spark, getattr(args, f"csv_{name}"), spec)
            for name, spec in FEEDS.items()
            if getattr(args, f"csv_{name}")
        }
        runs = refresh(spark, args.root, args.out, rebuild=("performance", "performance_for_bi"),
                       feed_frames=frames)
        for run in runs:
            print(run)
        return 0
    table = jobs().get(args.job)
    if table is None:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    df = table(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
