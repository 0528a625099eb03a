"""Command-line entry points for the dataset jobs.

    python -m lakeshift.cli count PATH                 # log 'Total Rows: N' for a Parquet dataset
    python -m lakeshift.cli fetch ROOT VALUE           # print up to 20 records named VALUE under ROOT
    python -m lakeshift.cli export ROOT VALUE TARGET   # export those records as lossless CSV

On a cluster, ship the package with the job (for example
``spark-submit --py-files lakeshift.zip lakeshift/cli.py count PATH``).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeshift.plans import datasets


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshift")
    commands = parser.add_subparsers(dest="command", required=True)
    count = commands.add_parser("count", help="count the rows of a Parquet dataset folder")
    count.add_argument("path")
    fetch = commands.add_parser("fetch", help="print records whose name equals VALUE from ORC files under ROOT")
    fetch.add_argument("root")
    fetch.add_argument("value")
    export = commands.add_parser("export", help="export records named VALUE from ORC files under ROOT as CSV")
    export.add_argument("root")
    export.add_argument("value")
    export.add_argument("target")
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)

    spark = SparkSession.builder.appName(f"lakeshift-{args.command}").getOrCreate()
    if args.command == "count":
        datasets.count_dataset_main([args.path], spark)
    elif args.command == "fetch":
        datasets.fetch_records_main([args.root, args.value], spark)
    else:
        exported = datasets.export_matches_csv(spark, args.root, args.value, args.target)
        print(f"Exported rows: {exported.count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
