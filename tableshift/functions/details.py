"""Fields of a run record's JSON ``details``: status, rows, duration and error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parsed(details: Column) -> Column:
    """The details as a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(details)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def integer_field(v: Column, name: str) -> Column:
    """A field holding a JSON integer, as bigint; NULL when missing or not an integer."""
    field = F.try_variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(field)
    whole = kind.isin(*_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(is_object(v) & whole, F.try_variant_get(field, "$", "bigint"))


def text_field(v: Column, name: str) -> Column:
    """A field as text (numbers and booleans in their JSON spelling); NULL if missing."""
    field = F.try_variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(field)
    as_text = F.when(kind == "STRING", F.variant_get(field, "$", "string")).when(
        kind != "VOID", F.to_json(field)
    )
    return F.when(is_object(v), as_text)


def status(v: Column) -> Column:
    """The status field trimmed and lower-cased."""
    return F.lower(F.trim(text_field(v, "status")))


def is_failed(details: Column) -> Column:
    """True when the details are JSON whose trimmed, lower-cased status is 'failed'."""
    return F.coalesce(status(parsed(details)) == "failed", F.lit(False))


def outcome(details: Column) -> Column:
    """'success', 'failed' or 'other' from the status of the details."""
    s = F.lower(text_field(parsed(details), "status"))
    return F.when(s == "success", "success").when(s == "failed", "failed").otherwise("other")
