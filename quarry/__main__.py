"""Run one job from the command line and write its result as Parquet.

    python -m quarry plans.epidemic.vaccination_progress --base /data/raw --out /data/out/vp

The job is named by its module under ``quarry`` and its function; it is
called with the session and ``--base``, the folder holding the raw tables.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module and function under quarry, e.g. plans.hotels.hotel_revenue")
    parser.add_argument("--base", required=True, help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result as Parquet; prints a sample when omitted")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"quarry.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    result = job(spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
