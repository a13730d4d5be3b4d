"""JSON documents as Spark variants.

Spark's variant parser reads the first JSON value of a text and ignores what
follows it, so ``json_document`` adds a check that the whole text is exactly
one JSON value, allowing white space around it.  Counting the elements of an
array with the text between its brackets catches text after a complete value.
The one way to fool that check is a ']' right after the value, closing the
array early; texts containing ']' are also parsed as the value of an object,
which such text cannot pass.  All checks stay inside the JVM, and most texts
are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_SPACE = "[ \t\n\r]*"


def json_document(text: Column) -> Column:
    """The text's single JSON value as a variant, or NULL when the text is not one."""
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    closes_early = F.when(~F.contains(text, F.lit("]")), F.lit(False)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull())
    return F.when(single & ~closes_early, F.try_parse_json(text))


def is_blank(text: Column) -> Column:
    """True when the text is empty or only JSON white space."""
    return text.rlike(f"^{_JSON_SPACE}$")


def opens_with(text: Column, bracket: str) -> Column:
    """True when a text's first character that is not JSON white space is ``bracket``."""
    return F.startswith(F.ltrim(text, F.lit(" \t\n\r")), F.lit(bracket))


def variant_kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, STRING, NULL, ... ."""
    schema = F.schema_of_variant(v)
    return F.when(F.is_variant_null(v), F.lit("NULL")).otherwise(F.regexp_extract(schema, r"^([A-Z]+)", 1))


def value_text(value: Column, as_written: Column) -> Column:
    """A member's value as text: strings decoded, null as NULL, other values ``as_written``, their JSON text."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            .when(kind != "VOID", F.coalesce(as_written, F.to_json(value))))
