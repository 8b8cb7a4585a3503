"""Build the shop warehouse from CSV files: raw tables, staging, marts, data tests and snapshots."""

import argparse
import logging
import sys

from tablewright import Warehouse, start_session
from tablewright.shop.project import build_from_csv


def main(argv: list[str] | None = None) -> int:
    """Run one build. The exit status is 1 if a data test fails."""
    parser = argparse.ArgumentParser("python -m tablewright.shop", description=__doc__)
    parser.add_argument(
        "csv_folder", help="holds raw_customers.csv, raw_orders.csv and so on"
    )
    parser.add_argument(
        "--database", help="where to build; without it, a trial run keeps nothing"
    )
    parser.add_argument(
        "--location", help="the folder for the database, if it has to be created"
    )
    parser.add_argument("--tests", choices=["report", "gate", "skip"], default="report")
    args = parser.parse_args(argv)
    if args.location and not args.database:
        parser.error("--location needs --database")

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = start_session("shop build")
    if args.database:
        warehouse = Warehouse.open(spark, args.database, args.location)
    else:
        warehouse = Warehouse.scratch(spark)
    result = build_from_csv(warehouse, args.csv_folder, tests=args.tests)
    result.summary().show(truncate=False)
    return int("failed" in result.outcomes.values())


if __name__ == "__main__":
    sys.exit(main())
