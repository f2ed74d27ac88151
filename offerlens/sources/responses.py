"""Read raw marketplace search responses and parse the offers they contain.

A poller writes one JSON line per request: ``response_id``, ``timestamp``, ``side``, the ``body``
as received, and the ``error`` if there was one. A response may be delivered more than once.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    json_array_length,
    lit,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from offerlens.functions.binding import let
from offerlens.functions.times import utc_day
from offerlens.schema import (
    OFFER_FIELDS,
    RESPONSES_SCHEMA,
    SEARCH_FIELDS,
    SIDES,
    Field,
    to_ddl,
)
from offerlens.sources.csv_sink import format_csv_columns
from offerlens.sources.tables import MAX_BYTES_PER_BATCH

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_mismatch",
}
# The JSON reader silently coerces non-string values in string fields. This matches the results.
NON_STRING_JSON_PATTERN = r"\A(?:[-\d{\[]|true\z|false\z)"


def read_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the responses in a landing directory."""
    return spark.read.schema(RESPONSES_SCHEMA).json(
        landing_dir, recursiveFileLookup=True
    )


def stream_responses(
    spark: SparkSession,
    landing_dir: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving responses from a landing directory."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.json(landing_dir, recursiveFileLookup=True)


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """Drop exact duplicate responses."""
    return responses.distinct()


def _failure_reason() -> Column:
    """Return the reason a response cannot be parsed, or null if it can."""
    has_valid_metadata = (
        col("response_id").isNotNull()
        & col("timestamp").isNotNull()
        & col("side").isin(*SIDES)
    )
    # from_json stops after the first value. Wrap the body in an array to detect trailing content.
    is_single_value = json_array_length(concat(lit("["), "body", lit(",0]"))) == 2
    is_single_object = col("body").rlike(r"\A\s*\{") & is_single_value
    return (
        when(~has_valid_metadata.eqNullSafe(True), "unreadable response record")
        .when(col("error").isNotNull(), col("error"))
        .when(~is_single_object.eqNullSafe(True), "body is not a JSON object")
    )


def _parse_body(element_type: str) -> Column:
    """Parse ``offers`` from the body. ``_mismatch`` is non-null on any type mismatch."""
    return from_json(
        "body", f"offers array<{element_type}>, _mismatch string", STRICT_JSON_OPTIONS
    )


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's metadata, ``failure`` reason and offer count (``n_offers``).

    A body whose ``offers`` are missing, null or empty counts as a success.
    """

    def count_offers(body: Column) -> Column:
        return when(body["_mismatch"].isNull(), zeroifnull(array_size(body["offers"])))

    # Parsing objects as empty structs is fast; other element types can only be counted as strings.
    offer_count = coalesce(
        *[let(_parse_body(dtype), count_offers) for dtype in ("struct<>", "string")]
    )
    mismatch_reason = when(col("n_offers").isNull(), "offers is not an array")
    return (
        responses.withColumn("failure", _failure_reason())
        .withColumn(
            "n_offers", when(col("failure").isNull(), offer_count.cast("bigint"))
        )
        .select(
            "response_id",
            "side",
            "timestamp",
            zeroifnull("n_offers").alias("n_offers"),
            coalesce("failure", mismatch_reason).alias("failure"),
        )
    )


def _build_checked_cast_sql(field: Field) -> str:
    """Build SQL to cast a variant field of ``m``. Mismatched types become null, not coerced."""
    field_ref = f"m.{field.name}"
    variant_type = f"schema_of_variant({field_ref})"
    cast_value = f"try_cast({field_ref} AS {field.type})"
    if field.type in ("string", "boolean"):
        type_check = f"{variant_type} = '{field.type.upper()}'"
    else:
        type_check = f"{variant_type} NOT IN ('STRING', 'BOOLEAN') AND {cast_value} = try_cast({field_ref} AS double)"
    return f"if({type_check}, {cast_value}, NULL) AS {field.name}"


def _explode_offers(responses: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode successful responses into one row per offer, with ``position`` and ``fields``.

    Nearly all bodies match the schema and are parsed in a single pass. The rest fall back to
    field-by-field parsing, and their rows also keep the raw variant values in ``_as_sent``.
    """
    variant_schema = to_ddl(field._replace(type="variant") for field in fields)
    fallback_offers = expr(f"""
        transform(
            from_json(body, 'offers array<string>', map('allowSingleQuotes', 'false')).offers,
            element -> transform(
                array(from_json(element, '{variant_schema}')),
                m -> struct(
                    {", ".join(map(_build_checked_cast_sql, fields))},
                    m AS _as_sent
                )
            )[0]
        )""")
    string_fields = [field.name for field in fields if field.type == "string"]

    def may_have_coerced_values(offer: Column) -> Column:
        return reduce(
            operator.or_,
            [offer[name].rlike(NON_STRING_JSON_PATTERN) for name in string_fields],
        )

    def extract_offers(body: Column) -> Column:
        needs_fallback = body["_mismatch"].isNotNull() | exists(
            body["offers"], may_have_coerced_values
        )
        typed_offers = transform(
            body["offers"], lambda offer: offer.withField("_as_sent", null_struct)
        )
        return when(needs_fallback, fallback_offers).otherwise(typed_offers)

    null_struct = lit(None).cast(f"struct<{variant_schema}>")
    parsed_body = _parse_body(f"struct<{to_ddl(fields)}>")
    offers = posexplode(
        when(_failure_reason().isNull(), let(parsed_body, extract_offers))
    )
    return responses.select("*", offers.alias("index", "offer")).selectExpr(
        "response_id", "index + 1 AS position", "side", "timestamp", "offer.*"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one typed, unrounded row per offer, with its response's side and timestamp.

    A field that is missing or has the wrong type becomes null; the rest of the offer is kept.
    """
    return _explode_offers(responses, OFFER_FIELDS + SEARCH_FIELDS).drop("_as_sent")


def parse_responses_as_text(responses: DataFrame) -> DataFrame:
    """Return one row per offer, with its ``day`` and the CSV columns formatted as strings.

    Unlike ``parse_responses``, this preserves strings in numeric fields, so that the files record
    what the API returned.
    """
    offers = _explode_offers(responses, OFFER_FIELDS).withColumn(
        "day", utc_day("timestamp")
    )
    return format_csv_columns(offers, as_sent=col("_as_sent")).drop("_as_sent")
