"""Bronze to silver: parse, filter, deduplicate and stamp raw events."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import parse_event_time
from ..schema import EVENT_KEY


def run_stamp() -> datetime:
    """One processing time for a whole run, fixed when the run starts.

    A literal rather than ``current_timestamp()``, so that recomputing a lost
    partition, or reading the returned rows later, gives the same value.
    """
    return datetime.now(timezone.utc).replace(tzinfo=timezone.utc)


def with_event_time(df: DataFrame, source: str = "timestamp") -> DataFrame:
    """Add ``event_timestamp`` parsed from the raw time text.

    A filter on the time would be moved below a plain projection, and parse each text a second time there.
    """
    return df.select("*", F.explode(F.array(parse_event_time(F.col(source)))).alias("event_timestamp"))


def require_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where the column is NULL (an empty string stays).

    ``isNotNull`` reaches the scan as a pushed filter where the source allows.
    """
    return df.where(F.col(column).isNotNull())


def require_user(df: DataFrame) -> DataFrame:
    """Drop rows without a user."""
    return require_not_null(df, "user_id")


def require_event_time(df: DataFrame) -> DataFrame:
    """Drop rows whose time was missing or did not parse."""
    return require_not_null(df, "event_timestamp")


def replace_raw_column(df: DataFrame) -> DataFrame:
    """Keep the event key columns, dropping the raw time text."""
    return df.select(*EVENT_KEY)


def dedupe_events(df: DataFrame, keys: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """One row per event key; NULLs compare equal, strings exactly.

    With only key columns left this is a partial plus final hash aggregate.
    """
    return df.dropDuplicates(list(keys))


def stamp_processing_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``processing_timestamp``, one value for the whole run."""
    return df.withColumn("processing_timestamp", F.lit(at or run_stamp()).cast("timestamp"))


def clean_events(bronze_rows: DataFrame, at: datetime | None = None) -> DataFrame:
    """The whole bronze-to-silver transform over raw event rows.

    Filters run before the shuffle of the deduplication, and the stamp is
    added after it, so only key columns cross the network.
    """
    return (bronze_rows
            .transform(with_event_time)
            .transform(require_user)
            .transform(require_event_time)
            .transform(replace_raw_column)
            .transform(dedupe_events)
            .transform(lambda d: stamp_processing_time(d, at)))
