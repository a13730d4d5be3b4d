"""Clean all raw objects and append every cleaned row to silver.

Needs BRONZE_BUCKET and SILVER_BUCKET.  RUN_STAMP, an ISO time with zone, names the
run: a retry with the same stamp skips the rows that the stopped run appended.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import SparkSession

from shoplake.jobs import configured_layers
from shoplake.plans.layers import bronze_to_silver


def main() -> None:
    layers = configured_layers("raw", "silver")
    stamp = os.environ.get("RUN_STAMP")
    spark = SparkSession.builder.appName("clean events").getOrCreate()
    bronze_to_silver(spark, layers, at=datetime.fromisoformat(stamp) if stamp else None, resume=bool(stamp))


if __name__ == "__main__":
    main()
