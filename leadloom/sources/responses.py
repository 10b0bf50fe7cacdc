"""Parse the vendor's saved JSON responses into typed rows.

Bodies are parsed as variants, so a field of an unexpected type becomes null without invalidating
the rest of its record. For duplicate JSON keys, the last value is kept. Spark allows duplicate keys
only when configured to; otherwise such bodies fall back to a Python UDF. All functions except
:func:`get_latest_full_profiles` are stateless projections and also work on streaming DataFrames.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_substr,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from leadloom.functions.text import clean_zip
from leadloom.session import ALLOW_DUPLICATE_KEYS_SETTING
from leadloom.sources.schemas import PROFILE_FIELDS, to_ddl

OK = "ok"
PAST_LAST_PAGE = "past_last_page"
REJECTED = "rejected"

# Sort key for the saved versions of a record: the highest value is the latest version.
RECENCY_COLUMNS = ("fetched_at", "response_id", "position")

# Spark's parser stops after the first complete value and ignores trailing content. Each body is
# therefore parsed as "[body, checksum]": the checksum is the second element only if the body is
# exactly one JSON value, neither truncated nor followed by anything else.
_PARSE_DOCUMENT_EXPR = (
    "try_parse_json(concat('[', json_text, ',', crc32(binary(body)), ']'))"
)
_CHECKSUM_MATCHES_EXPR = (
    "try_variant_get(document, '$[1]', 'bigint') = crc32(binary(body))"
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``n_records`` columns to each response.

    A response is ``ok`` if it has an array of records, even an empty one, and ``past_last_page`` if
    it is the vendor's end-of-results error. Anything else is ``rejected``.
    """
    parsed_df = _with_parsed_document(responses)
    counted_df = parsed_df.withColumns(
        {
            "n_records": when(
                F.expr("status_code = 200"), array_size(_extract_records())
            ),
            "at_end": F.expr(
                f"status_code = 400 AND {_CHECKSUM_MATCHES_EXPR}"
                " AND to_json(try_variant_get(document, '$[0].success')) = 'false'"
                " AND to_json(try_variant_get(document, '$[0].statusCode')) = '400'"
            ),
        }
    )
    outcome = when(isnotnull("n_records"), OK).when(col("at_end"), PAST_LAST_PAGE)
    return counted_df.select(
        *responses.columns,
        outcome.otherwise(REJECTED).alias("outcome"),
        zeroifnull("n_records").alias("n_records"),
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the rejected responses unchanged, for inspection or retry."""
    rejected_df = classify_responses(responses).where(col("outcome") == REJECTED)
    return rejected_df.select(*responses.columns)


def flatten_contact_responses(responses: DataFrame) -> DataFrame:
    """Flatten contact search responses to one row per contact."""
    return flatten_responses(responses, "contact_search").select(
        *RECENCY_COLUMNS,
        "branch_id",
        "target_id",
        "page",
        _extract_field("id", "bigint").alias("contact_id"),
        _extract_field("company.id", "bigint").alias("company_id"),
        _extract_field("jobTitle").alias("job_title"),
        _extract_field("hasEmail", "boolean").alias("has_email"),
        _extract_field("hasMobilePhone", "boolean").alias("has_mobile_phone"),
    )


def flatten_intent_responses(responses: DataFrame) -> DataFrame:
    """Flatten intent search responses to one row per signal."""
    iso_date = regexp_substr(
        _extract_field("signalDate"), lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    )
    return flatten_responses(responses, "intent_search").select(
        *RECENCY_COLUMNS,
        "branch_id",
        "target_id",
        _extract_field("company.id", "bigint").alias("company_id"),
        _extract_field("topic").alias("topic"),
        _extract_field("signalScore", "int").alias("signal_score"),
        _extract_field("audienceStrength").alias("audience_strength"),
        iso_date.try_cast("date").alias("signal_date"),
    )


def flatten_enrich_responses(responses: DataFrame) -> DataFrame:
    """Flatten enrichment responses to one row per profile. The company ID may be nested or flat."""
    return flatten_responses(responses, "enrich").select(
        "response_id",
        "position",
        "fetched_at",
        _extract_field("id", "bigint").alias("contact_id"),
        _extract_company_id().alias("company_id"),
        _extract_field("firstName").alias("first_name"),
        _extract_field("lastName").alias("last_name"),
        _extract_field("jobTitle").alias("job_title"),
        _extract_field("email").alias("email"),
        _extract_field("phone").alias("phone"),
        _extract_field("street").alias("street"),
        clean_zip(_build_string_field_expr("zipCode")).alias("zip"),
        _extract_field("directPhoneDoNotCall", "boolean").alias(
            "direct_phone_do_not_call"
        ),
    )


def get_latest_full_profiles(responses: DataFrame, raw_zip: bool = False) -> DataFrame:
    """Return the latest enrichment per non-null contact ID: ``response_id`` and all 61 fields.

    Each profile field is read from the camelCase key of its name, and is null on a JSON type
    mismatch. ``zip`` is normalized unless ``raw_zip`` is set.
    """
    latest_df = (
        flatten_responses(responses, "enrich")
        .groupBy(_extract_field("id", "bigint").alias("contact_id"))
        .agg(
            F.max(struct(*RECENCY_COLUMNS, to_json("record").alias("record"))).alias(
                "latest"
            )
        )
        .where("contact_id IS NOT NULL")
        .selectExpr(
            "contact_id", "latest.response_id", "parse_json(latest.record) AS record"
        )
    )
    schema = StructType.fromDDL(to_ddl(PROFILE_FIELDS))
    fields = {
        name: F.expr(expr)
        for name, expr in _build_struct_field_exprs("record", schema).items()
    }
    nested_name = F.expr(
        _build_strict_cast_expr(
            "try_variant_get(record, '$.company.name')", StringType()
        )
    )
    fields |= {
        "contact_id": col("contact_id"),
        "company_id": _extract_company_id(),
        "company_name": coalesce(nested_name, fields["company_name"]),
        "zip": (
            _extract_field("zipCode")
            if raw_zip
            else clean_zip(_build_string_field_expr("zipCode"))
        ),
    }
    return latest_df.select(
        "response_id", *(column.alias(name) for name, column in fields.items())
    )


def extract_first_enriched_contacts(responses: DataFrame) -> DataFrame:
    """Return each enrichment response with ``is_ok`` and its first contact's ID and address."""
    parsed_df = _with_parsed_document(responses.where("endpoint = 'enrich'"))
    records = when(F.expr("status_code = 200"), _extract_records())
    return (
        parsed_df.withColumn("records", records)
        .withColumn("record", get("records", 0))
        .select(
            *responses.columns,
            isnotnull("records").alias("is_ok"),
            _extract_field("id", "bigint").alias("contact_id"),
            _extract_field("street").alias("street"),
            clean_zip(_build_string_field_expr("zipCode")).alias("zip"),
        )
    )


def extract_first_company_hits(responses: DataFrame) -> DataFrame:
    """Return the hit count and first hit of each successful company search."""
    return (
        _parse_responses(responses, "company_search")
        .where("records IS NOT NULL")
        .selectExpr(
            "response_id", "array_size(records) AS n_hits", "get(records, 0) AS record"
        )
        .withColumns(
            {
                "company_id": _extract_field("id", "bigint"),
                "company_name": _extract_field("name"),
            }
        )
        .drop("record")
    )


def flatten_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Explode an endpoint's responses to one row per variant ``record``, with its ``position``."""
    # An outer explode keeps the optimizer from extracting the records again to test for emptiness.
    return (
        _parse_responses(responses, endpoint)
        .select("*", posexplode_outer("records").alias("position", "record"))
        .where("position IS NOT NULL")
        .withColumn("position", F.expr("position + 1"))
        .drop("records")
    )


def _parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    successful_df = responses.where(col("endpoint") == endpoint).where(
        "status_code = 200"
    )
    return (
        _with_parsed_document(successful_df)
        .withColumn("records", _extract_records())
        .drop("body", "document")
    )


def _with_parsed_document(responses: DataFrame) -> DataFrame:
    df = responses.withColumn("json_text", col("body"))
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) != "true":
        deduplicate_keys_udf = arrow_udf(_deduplicate_json_keys, StringType())
        unparseable_body = F.expr(f"if({_PARSE_DOCUMENT_EXPR} IS NULL, body, NULL)")
        df = df.withColumn(
            "json_text", coalesce(deduplicate_keys_udf(unparseable_body), "body")
        )
    # The explode blocks predicate pushdown, which would reparse the body for every reference.
    return df.withColumn(
        "document", F.expr(f"explode(array({_PARSE_DOCUMENT_EXPR}))")
    ).drop("json_text")


def _deduplicate_json_keys(bodies: pa.Array) -> pa.Array:
    def reserialize(body: str | None) -> str | None:
        try:
            return body and json.dumps(json.loads(body), allow_nan=False)
        except (ValueError, RecursionError):
            return None

    return pa.array([reserialize(body) for body in bodies.to_pylist()], pa.string())


def _extract_records() -> Column:
    """Extract the records array from a parsed body, or null if it has none.

    Enrichment responses nest their records in the first result. An empty result list yields an
    empty array.
    """

    def build_array_expr(path: str) -> str:
        return f"try_variant_get(document, '$[0].{path}', 'array<variant>')"

    return F.expr(f"""CASE
            WHEN ({_CHECKSUM_MATCHES_EXPR}) IS NOT TRUE THEN NULL
            WHEN endpoint != 'enrich' THEN {build_array_expr("data")}
            WHEN array_size({build_array_expr("data.result")}) = 0 THEN array()
            ELSE {build_array_expr("data.result[0].data")}
        END""")


def _extract_company_id() -> Column:
    return coalesce(
        _extract_field("company.id", "bigint"), _extract_field("companyId", "bigint")
    )


def _extract_field(path: str, data_type: str = "string") -> Column:
    """Extract a field of ``record``. Any value casts to string; other types must match in JSON."""
    variant_expr = f"try_variant_get(record, '$.{path}')"
    return F.expr(
        _build_string_field_expr(path)
        if data_type == "string"
        else _build_scalar_cast_expr(variant_expr, data_type)
    )


def _build_scalar_cast_expr(variant_expr: str, data_type: str) -> str:
    """Build a strict cast via the variant's JSON text, so "7" and 1.5 are rejected as integers."""
    if data_type == "string":
        return f"""if(startswith(to_json({variant_expr}), '"'), string({variant_expr}), NULL)"""
    if data_type == "boolean":
        return f"CASE to_json({variant_expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"try_cast(to_json({variant_expr}) AS {data_type})"


def _build_strict_cast_expr(variant_expr: str, data_type: DataType) -> str:
    """Build a recursive cast of a variant to ``data_type``, with null for each type mismatch."""
    if isinstance(data_type, ArrayType):
        element_expr = _build_strict_cast_expr("item", data_type.elementType)
        return f"transform(try_variant_get({variant_expr}, '$', 'array<variant>'), item -> {element_expr})"
    if isinstance(data_type, StructType):
        struct_args = ", ".join(
            f"'{name}', {expr}"
            for name, expr in _build_struct_field_exprs(variant_expr, data_type).items()
        )
        return f"if(startswith(to_json({variant_expr}), '{{'), named_struct({struct_args}), NULL)"
    return _build_scalar_cast_expr(variant_expr, data_type.simpleString())


def _build_struct_field_exprs(variant_expr: str, schema: StructType) -> dict[str, str]:
    json_keys = (
        re.sub("_(.)", lambda match: match[1].upper(), name) for name in schema.names
    )
    return {
        field.name: _build_strict_cast_expr(
            f"try_variant_get({variant_expr}, '$.{key}')", field.dataType
        )
        for field, key in zip(schema, json_keys, strict=True)
    }


def _build_string_field_expr(path: str) -> str:
    return f"try_variant_get(record, '$.{path}', 'string')"
