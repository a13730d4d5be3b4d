"""Named jobs over a folder of exported tables.

Each function takes a SparkSession and the folder holding
``collect_requests.parquet``, ``bronze_objects.parquet`` and
``silver_events.parquet``, and returns a DataFrame.  Jobs that write (land,
append, rebuild, publish) write into a fresh folder below the cluster's
checkpoint root, never into the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.time import parse_event_time as parse_event_time_col
from .operators import activity, approx, cooccurrence, funnels, graph, quality, sequences
from .operators.ingest import ingest_report as _ingest_report
from .operators.ingest import validate_contract as _validate
from .operators.summary import dashboard_kpis as _dashboard_kpis
from .operators.summary import distinct_events, summarize_distinct_events
from .plans import layers as L
from .schema import SILVER_COLUMNS
from .session import configure, work_dir
from .sources.bronze import read_bronze as _read_bronze
from .sources.catalog import create_namespace, preview
from .sources.tables import read_table, table_scan

SILVER_TABLE = "lake.silver"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_events(_t(spark, folder, "silver_events"))


# -- collection ---------------------------------------------------------------------

def validate_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every collection request against the event contract."""
    return _validate(_t(spark, folder, "collect_requests"))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per outcome."""
    return _ingest_report(_validate(_t(spark, folder, "collect_requests")))


def collect_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land every accepted request as a raw object in a new raw store, with a report per outcome."""
    base = work_dir(spark, "collect")
    return L.land_requests(_t(spark, folder, "collect_requests"), f"{base}/raw", report_base=f"{base}/reports")


def rejections_by_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome shares per replica and hour."""
    return quality.rejections_by_replica(_validate(_t(spark, folder, "collect_requests"),
                                                   keep=("request_id", "replica", "received_at")))


def resent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies sent more than once."""
    return quality.resent_requests(_t(spark, folder, "collect_requests"))


# -- raw layer ----------------------------------------------------------------------

def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Raw objects as events with four nullable strings."""
    return _read_bronze(_t(spark, folder, "bronze_objects"))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw event's time text and its UTC timestamp."""
    rows = _read_bronze(_t(spark, folder, "bronze_objects"))
    return rows.select("object_name", "timestamp", parse_event_time_col(F.col("timestamp")).alias("event_timestamp"))



def time_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes of raw time texts and how many parse."""
    return quality.time_format_profile(_read_bronze(_t(spark, folder, "bronze_objects")))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows written more than an hour after their event."""
    return quality.late_arrivals(_t(spark, folder, "bronze_objects"))


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-quality account of the raw store."""
    return quality.bronze_quality_report(_t(spark, folder, "bronze_objects"))


def quarantine_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows cleaning would drop, written to a quarantine table with their reason."""
    path = f"{work_dir(spark, 'quarantine')}/quarantine"
    quality.quarantine_rows(_t(spark, folder, "bronze_objects")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that producers really send, with their JSON types."""
    return quality.schema_drift_report(_t(spark, folder, "bronze_objects"))


def bronze_silver_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Event keys only in cleaned raw data or only in silver."""
    cleaned = L.clean_raw(_t(spark, folder, "bronze_objects"))
    return quality.bronze_silver_reconcile(cleaned, _t(spark, folder, "silver_events"))


def requests_landed_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests that never landed, and raw objects no accepted request explains."""
    return quality.requests_landed_reconcile(_t(spark, folder, "collect_requests"), _t(spark, folder, "landed_objects"))


def event_load_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of landing, how many events reached silver and how long they took."""
    return quality.event_load_delay(_t(spark, folder, "landed_objects"), _t(spark, folder, "loaded_events"))


# -- bronze to silver to gold ---------------------------------------------------------

def _layers(spark: SparkSession, folder: str, name: str) -> L.Layers:
    base = work_dir(spark, name)
    return L.Layers(raw=f"{folder.rstrip('/')}/bronze_objects.parquet", silver=f"{base}/silver", gold=f"{base}/gold")


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all raw objects and append them to a silver table; the appended rows."""
    configure(spark)
    return L.bronze_to_silver(spark, _layers(spark, folder, "bronze-to-silver"))


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold recounted from every silver row, written sorted; the gold table name switches to it."""
    configure(spark)
    base = work_dir(spark, "silver-to-gold")
    layers = L.Layers(raw="-", silver=f"{folder.rstrip('/')}/silver_events.parquet", gold=f"{base}/gold")
    create_namespace(spark, "analytics", f"{base}/analytics.db")
    return table_scan(spark, L.silver_to_gold(spark, layers, name=L.GOLD_TABLE))


def publish_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Gold built, registered as analytics.user_event_summary and read by name."""
    configure(spark)
    base = work_dir(spark, "publish")
    layers = L.Layers(raw="-", silver=f"{folder.rstrip('/')}/silver_events.parquet", gold=f"{base}/gold")
    served = L.publish_summary(spark, L.silver_to_gold(spark, layers), namespace_location=f"{base}/analytics.db")
    preview(spark.table(L.GOLD_TABLE)).show(truncate=False)
    return served


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily key figures, registered as analytics.dashboard_kpis and read by name."""
    figures = _dashboard_kpis(_events(spark, folder))
    base = work_dir(spark, "dashboard")
    create_namespace(spark, "analytics", f"{base}/analytics.db")
    L.replace_table(figures, f"{base}/dashboard_kpis", name="analytics.dashboard_kpis")
    return spark.table("analytics.dashboard_kpis")


def rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and gold rebuilt from all raw objects."""
    configure(spark)
    layers = _layers(spark, folder, "rebuild")
    return L.rebuild_from_bronze(spark, layers, objects=_t(spark, folder, "bronze_objects"))


def gold_distinct_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Gold with each event key counted once, sorted."""
    return summarize_distinct_events(_t(spark, folder, "silver_events"))


def gold_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """How far row counts overstate distinct events per (user, type)."""
    return quality.gold_overcount(_t(spark, folder, "silver_events"))


def compact_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rewritten with one row per event key, first copy kept, switched by name."""
    configure(spark)
    layers = _layers(spark, folder, "compact")
    create_namespace(spark, "lake", f"{layers.silver}.db")
    L.replace_silver(L.compact_silver(_t(spark, folder, "silver_events")), layers, SILVER_TABLE)
    return L.current_silver(spark, layers).select(*SILVER_COLUMNS)


def partition_silver_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rewritten with one folder per UTC event date, switched by name."""
    configure(spark)
    layers = _layers(spark, folder, "partition")
    create_namespace(spark, "lake", f"{layers.silver}.db")
    L.replace_silver(_t(spark, folder, "silver_events"), layers, SILVER_TABLE)
    return L.current_silver(spark, layers).select(*SILVER_COLUMNS, "event_date")


# -- silver checks --------------------------------------------------------------------

def silver_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows that break a promise."""
    return quality.silver_constraint_check(_t(spark, folder, "silver_events"))


def silver_repeat_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Event keys silver holds more than once."""
    return quality.silver_repeat_keys(_t(spark, folder, "silver_events"))


def silver_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each past run appended."""
    return quality.silver_run_history(_t(spark, folder, "silver_events"))


def event_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Event-type spellings with volume and a normalised form."""
    return quality.event_type_profile(_events(spark, folder))


def sample_silver(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-percent sample of silver rows."""
    return approx.sample_rows(_t(spark, folder, "silver_events"), 0.01, seed=42)


# -- activity ---------------------------------------------------------------------------

def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC day."""
    return activity.daily_active_users(_t(spark, folder, "silver_events"))


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and events per Monday-to-Sunday UTC week."""
    return activity.weekly_active_users(_events(spark, folder))


def weekly_user_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """New, staying, returning and lost users per week."""
    return activity.weekly_user_lifecycle(_t(spark, folder, "silver_events"))


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per UTC day and event type."""
    return activity.daily_event_counts(_events(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users and active days per hour of day and event type."""
    return activity.hourly_profile(_events(spark, folder))


def item_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per item and event type."""
    return activity.item_event_summary(_events(spark, folder))


def user_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events and the share of views, carts, purchases and the rest."""
    return activity.user_event_mix(_events(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most active users, with their purchases."""
    return activity.top_users(_events(spark, folder))


def top_items_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten best-selling items by purchase events."""
    return activity.top_items_daily(_events(spark, folder))


def repeat_purchasers(spark: SparkSession, folder: str) -> DataFrame:
    """Users who bought on at least two days, with counts and span."""
    return activity.repeat_purchasers(_events(spark, folder))


def heavy_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Users with more than five percent of a day's events."""
    return activity.heavy_users_daily(_events(spark, folder))


def rolling_item_views_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Views per item and day, and over the trailing seven days."""
    return activity.rolling_item_views_7d(_events(spark, folder))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each weekly cohort active again in each later week."""
    return activity.weekly_retention(_events(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC day."""
    return approx.approx_daily_active_users(_t(spark, folder, "silver_events"))


def approx_events_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per user."""
    return approx.approx_events_per_user_quantiles(_events(spark, folder))


def approx_heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with at least half a percent of all views, in bounded memory."""
    return approx.approx_heavy_items(_events(spark, folder))


# -- funnels and sequences ----------------------------------------------------------------

def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers, carters and buyers per UTC day, with step rates."""
    return funnels.daily_funnel(_events(spark, folder))


def item_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts, purchases, viewing and buying users, and conversion per item."""
    return funnels.item_funnel(_events(spark, folder))


def user_funnel_stages(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user got through view, cart and purchase, and when."""
    return funnels.user_funnel_stages(_events(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """User and item pairs carted but not bought afterwards."""
    return funnels.cart_abandonment(_events(spark, folder))


def view_to_purchase_time(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from first view to first purchase per user and item."""
    return funnels.view_to_purchase_time(_events(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events split into sessions at gaps over 30 minutes."""
    return sequences.user_sessions(_events(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each session went from view to cart to purchase."""
    return sequences.session_funnel(_events(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily session count, length, duration, bounce and purchase shares."""
    return sequences.session_summary(sequences.user_sessions(_events(spark, folder)))


def next_event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of each event type followed by each next type."""
    return sequences.next_event_transitions(_events(spark, folder))


def item_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Damped random-walk score of items over item-to-next-item transitions."""
    events = _events(spark, folder)
    nodes = events.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("node")).distinct()
    return graph.damped_rank(sequences.item_transitions(events), nodes)


def item_cooccurrence_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items most often viewed on the same user-days as each item."""
    return cooccurrence.items_viewed_together(_t(spark, folder, "silver_events"))


def user_item_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of users and items, labelled by their smallest item."""
    return graph.user_item_components(_t(spark, folder, "silver_events"))


# -- models -------------------------------------------------------------------------------
