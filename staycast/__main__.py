"""Command line for the scheduled batch job.

    spark-submit staycast/__main__.py --stays <folder> --weather <folder> \\
        --namespace hotel_data --out <folder> [--stays-format avro]

or ``python -m staycast ...`` with a local Spark. Prints one line per dataset
with its row count after the run. Rerunning with the same arguments after a
stop leaves exactly what one clean run leaves.
"""

from __future__ import annotations

import argparse

from staycast.plans.batch import Layout, batch_run
from staycast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staycast", description=__doc__.splitlines()[0])
    parser.add_argument("--stays", required=True, help="stays source folder (Avro or Parquet)")
    parser.add_argument("--weather", required=True, help="hotel weather Parquet folder")
    parser.add_argument("--namespace", required=True, help="catalog namespace for the tables")
    parser.add_argument("--out", required=True, help="folder for tables and exports")
    parser.add_argument("--stays-format", default="parquet", choices=("parquet", "avro"))
    parser.add_argument("--table-format", default="parquet", help="format of the catalog tables")
    parser.add_argument(
        "--refresh-wide", action="store_true", help="rebuild the wide table even if it exists"
    )
    parser.add_argument("--k", type=int, default=10, help="ranks kept by the top-k reports")
    parser.add_argument("--longer-than", type=int, default=7, help="nights of a long stay")
    args = parser.parse_args(argv)

    spark = build_session("staycast-batch")
    counts = batch_run(
        spark,
        args.stays,
        args.weather,
        Layout(namespace=args.namespace, out=args.out),
        stays_format=args.stays_format,
        table_format=args.table_format,
        refresh_wide=args.refresh_wide,
        k=args.k,
        longer_than=args.longer_than,
    )
    for row in counts.collect():
        print(f"{row.dataset}\t{row.rows}")


if __name__ == "__main__":
    main()
