"""Clean a folder of JSON files, one event per line, and append every cleaned row to silver.

Needs BRONZE_BUCKET, the folder, and SILVER_BUCKET.  The files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake.jobs import configured_layers
from shoplake.plans.layers import bronze_to_silver
from shoplake.sources.bronze import json_lines


def main() -> None:
    layers = configured_layers("raw", "silver")
    spark = SparkSession.builder.appName("clean event files").getOrCreate()
    bronze_to_silver(spark, layers, objects=json_lines(spark, layers.raw))


if __name__ == "__main__":
    main()
