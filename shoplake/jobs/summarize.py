"""Replace gold with the counts over all of silver.  Needs SILVER_BUCKET and GOLD_BUCKET."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake.jobs import configured_layers
from shoplake.plans.layers import silver_to_gold


def main() -> None:
    layers = configured_layers("silver", "gold")
    spark = SparkSession.builder.appName("summarize events").getOrCreate()
    print(silver_to_gold(spark, layers))


if __name__ == "__main__":
    main()
