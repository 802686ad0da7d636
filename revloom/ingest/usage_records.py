"""Validate platform API responses and count the recipes and connections they describe.

A valid payload holds one asset's state on one day:

    {"workspace_id": "...", "asset_id": "...", "kind": "recipe", "date": "2024-12-18",
     "is_active": true, "updated_at": "2024-12-18T01:30:00"}
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from revloom.functions.deep_json import extract_top_level_fields
from revloom.operators.columns import with_computed
from revloom.operators.quarantine import first_failed_rule

ASSET_KINDS = ("recipe", "connection")
ASSET_KEY = ("workspace_id", "kind", "asset_id", "usage_date")
ASSET_VERSION = ("updated_at", "record_id")

FIELD_TYPES = {
    "workspace_id": str,
    "asset_id": str,
    "kind": str,
    "date": str,
    "is_active": bool,
    "updated_at": str,
}
# The ids and `is_active` use variant to preserve their JSON type: read as a string, a number would be accepted as
# an id. The other fields can only pass validation if they are JSON strings.
PAYLOAD_SCHEMA = """workspace_id variant, asset_id variant, kind string, date string, is_active variant,
    updated_at string"""
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_SMALLEST_PARSER_LIMIT = 1000
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def validate_records(feed: DataFrame) -> DataFrame:
    """Parse each payload once and return its typed fields with a rejection `reason`, null for valid records.

    Only invalid records keep their `payload`. Parsing never raises, but a payload that exceeds the limits of
    Spark's parser is marked as malformed until `revalidate_malformed_records` rechecks it.
    """
    record = col("record")
    fields = {name: record[name] for name in FIELD_TYPES}
    for name, json_type in (
        ("workspace_id", "STRING"),
        ("asset_id", "STRING"),
        ("is_active", "BOOLEAN"),
    ):
        fields[name] = _cast_if_json_type(json_type, fields[name])
    return _apply_validation_rules(
        _with_parsed_record(feed), record.isNotNull(), fields
    )


def revalidate_malformed_records(validated: DataFrame) -> DataFrame:
    """Revalidate malformed records that may be valid JSON, using a parser without Spark's limits.

    Expects a materialized `validate_records` result. Spark's parser rejects very long numbers and keys, very deep
    nesting, and duplicate keys inside an id or `is_active`. These only occur in long payloads or those with a nested
    object, so most records never leave the JVM.
    """
    payload = col("payload")
    may_exceed_limits = (length(payload) > _SMALLEST_PARSER_LIMIT) | (
        regexp_count(payload, lit(r"\{")) > 1
    )
    ends_with_brace = btrim(payload, lit(" \t\r\n")).endswith("}")
    is_candidate = (
        (col("reason") == "malformed") & ends_with_brace & may_exceed_limits
    ).eqNullSafe(True)
    candidates = validated.filter(is_candidate).select(
        "record_id", "fetched_at", payload, lit(200).alias("http_status")
    )
    if candidates.isEmpty():
        return validated
    parsed = candidates.withColumn(
        "record", extract_top_level_fields(payload, FIELD_TYPES)
    )
    record = col("record")
    revalidated = _apply_validation_rules(
        parsed, record.isNotNull(), {name: record[name] for name in FIELD_TYPES}
    )
    return validated.filter(~is_candidate).unionByName(revalidated)


def _apply_validation_rules(
    feed: DataFrame, is_object: Column, fields: Mapping[str, Column]
) -> DataFrame:
    columns = {
        name: fields[name] for name in ("workspace_id", "asset_id", "kind", "is_active")
    }
    columns["usage_date"] = _parse_datetime_strict(
        fields["date"], _DATE_PATTERN, "date"
    )
    columns["updated_at"] = _parse_datetime_strict(
        fields["updated_at"], _TIMESTAMP_PATTERN, "timestamp_ntz"
    )
    typed = with_computed(feed, {"is_object": is_object, **columns})
    reason = first_failed_rule(
        {
            "http_error": col("http_status") == 200,
            "malformed": col("is_object"),
            "bad_workspace_id": col("workspace_id") != "",
            "bad_asset_id": col("asset_id") != "",
            "bad_kind": col("kind").isin(*ASSET_KINDS),
            "bad_date": col("usage_date").isNotNull(),
            "bad_is_active": col("is_active").isNotNull(),
            "bad_updated_at": col("updated_at").isNotNull(),
        }
    )
    return typed.withColumn("reason", reason).select(
        *ASSET_KEY,
        "is_active",
        *ASSET_VERSION,
        "fetched_at",
        "reason",
        when(col("reason").isNotNull(), col("payload")).alias("payload"),
    )


def _with_parsed_record(feed: DataFrame) -> DataFrame:
    """Add `record`: the payload's fields with their JSON types, or null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing text. To detect that, the payload is wrapped in an
    envelope ending in a checksum that the payload cannot spoof. Payloads that exceed the parser's limits, such as
    nesting a thousand levels deep, also yield null.
    """
    checksum = xxhash64("payload")
    envelope = col("envelope")
    text = concat(
        lit('{"items":['),
        "payload",
        lit('],"seal":'),
        checksum.cast("string"),
        lit("}"),
    )
    schema = f"items array<struct<{PAYLOAD_SCHEMA}>>, seal long, unparsed string"
    is_fully_parsed = (
        (size(envelope["items"]) == 1)
        & (envelope["seal"] == checksum)
        & envelope["unparsed"].isNull()
    )
    parsed = feed.withColumn("envelope", from_json(text, schema, _STRICT_JSON_OPTIONS))
    return parsed.withColumn("record", when(is_fully_parsed, get(envelope["items"], 0)))


def _cast_if_json_type(json_type: str, value: Column) -> Column:
    """Cast a variant to `json_type` if it holds that type, otherwise return null."""
    # `schema_of_variant` overflows the executor's stack on deeply nested values, so exclude arrays and objects first.
    is_scalar = (
        value.try_cast("array<variant>").isNull()
        & value.try_cast("map<string, variant>").isNull()
    )
    return when(
        is_scalar & (schema_of_variant(value) == json_type), value.try_cast(json_type)
    )


def _parse_datetime_strict(text: Column, pattern: str, data_type: str) -> Column:
    """Parse a date or timestamp, returning null unless it fully matches `pattern` and is a valid calendar date."""
    return regexp_extract(text, rf"\A{pattern}\z", 0).try_cast(data_type)


def daily_asset_counts(assets: DataFrame) -> DataFrame:
    """Count `active` and `total` assets per workspace, day and kind. Expects one row per asset and day."""
    grouped = assets.groupBy("workspace_id", "usage_date", "kind")
    return grouped.agg(count_if("is_active").alias("active"), count("*").alias("total"))


def select_counts_for_kind(counts: DataFrame, kind: str) -> DataFrame:
    """Select the daily counts for one asset kind, with kind-specific column names such as `active_recipes`."""
    renames = {name: f"{name}_{kind}s" for name in ("active", "total")}
    return counts.filter(col("kind") == kind).drop("kind").withColumnsRenamed(renames)
