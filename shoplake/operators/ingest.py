"""Collection: judge request bodies against the event contract and name objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.documents import json_document, variant_kind
from ..schema import CONTRACT_FIELDS

ACCEPTED = "accepted"
MALFORMED = "malformed"


def media_type_ok(content_type: Column) -> Column:
    """Absent, application/json, or application/<anything>+json (case ignored)."""
    media = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    return content_type.isNull() | (media == "application/json") | media.rlike(r"^application/.*\+json$")


def with_contract_outcome(requests: DataFrame, keep: tuple[str, ...], with_fields: bool = False) -> DataFrame:
    """Add ``outcome``: 'accepted', 'malformed' or 'bad_<field>' for the first failing field.

    The body is parsed once per row, in its own projection, and each field's
    JSON type is read once; the outcome then only compares strings.  With
    ``with_fields`` the four decoded field values are kept as well.
    """
    parsed = requests.select(*keep, "content_type", "body", json_document(F.col("body")).alias("_doc"))
    typed = parsed.select(
        *keep, "content_type", "body", "_doc", variant_kind(F.col("_doc")).alias("_kind"),
        *[F.schema_of_variant(F.try_variant_get(F.col("_doc"), f"$.{f}", "variant")).alias(f"_type_{f}")
          for f in CONTRACT_FIELDS])
    outcome = F.when(~media_type_ok(F.col("content_type")) | F.col("body").isNull(), F.lit(MALFORMED))
    outcome = outcome.when(F.coalesce(F.col("_kind") != "OBJECT", F.lit(True)), F.lit(MALFORMED))
    for field in CONTRACT_FIELDS:
        outcome = outcome.when(F.coalesce(F.col(f"_type_{field}") != "STRING", F.lit(True)), F.lit(f"bad_{field}"))
    fields = [F.try_variant_get(F.col("_doc"), f"$.{f}", "string").alias(f) for f in CONTRACT_FIELDS] \
        if with_fields else []
    return typed.select(*keep, outcome.otherwise(F.lit(ACCEPTED)).alias("outcome"), *fields)


def validate_contract(requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Every request with its outcome; each resend is judged on its own."""
    return with_contract_outcome(requests, keep)


def project_contract(requests: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """The four contract fields of accepted requests, in contract order.

    Strings are decoded and kept as sent: nothing trimmed, empty strings and
    unparseable times kept.  Unknown keys are dropped.
    """
    judged = with_contract_outcome(requests, keep, with_fields=True)
    return judged.where(F.col("outcome") == ACCEPTED).select(*keep, *CONTRACT_FIELDS)


def ingest_report(judged: DataFrame) -> DataFrame:
    """Requests per outcome; outcomes that never occur get no row."""
    return judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_requests"))


def encode_json(df: DataFrame) -> Column:
    """One line of JSON with exactly the four contract keys, in order."""
    return F.to_json(F.struct(*[F.col(f) for f in CONTRACT_FIELDS]))


def object_name(arrival: Column, request_id: Column, salt: str, attempt: Column | int = 0) -> Column:
    """``event_<yyyyMMdd>_<HHmmss>_<8 hex>.json`` from arrival time and a suffix.

    The suffix is a salted hash: random across runs (the salt is drawn per
    run) but fixed within one, so a recomputed partition names each request
    the same way.  ``attempt`` re-draws the suffix after a collision.
    """
    attempt_col = attempt if isinstance(attempt, Column) else F.lit(attempt)
    suffix = F.substring(F.sha2(F.concat_ws(":", F.lit(salt), request_id, attempt_col.cast("string")), 256), 1, 8)
    return F.concat(F.lit("event_"), F.date_format(arrival, "yyyyMMdd_HHmmss"), F.lit("_"), suffix, F.lit(".json"))
