"""Run one job over a data folder and show or save its result.

    python -m strata NAME DATA_DIR [--arg KEY=VALUE ...] [--out PATH] [--rows N]
    python -m strata --list

``--arg`` passes a job parameter, e.g. ``--arg day=2023-03-31`` or
``--arg season=2022``; whole numbers are passed as integers.
"""

from __future__ import annotations

import argparse

from strata.plans.catalog import QUERIES
from strata.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument("name", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--arg", action="append", default=[], metavar="KEY=VALUE",
                        help="job parameter, e.g. day=2023-03-31")
    args = parser.parse_args()
    if args.list or not args.name:
        print("\n".join(sorted(QUERIES)))
        return
    spark = build_session(master=args.master)
    params = {}
    for item in args.arg:
        key, _, value = item.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    result = QUERIES[args.name](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
