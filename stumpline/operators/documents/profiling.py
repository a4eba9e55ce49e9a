"""Profile the fields and JSON types in documents to detect schema drift and data that is not loaded into any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.json_values import optional_field
from stumpline.operators.documents.parsing import (
    flatten_deliveries,
    flatten_overs,
    with_column_evaluated_once,
)

# Casting a variant to one of these types returns null for the parts that do not match and keeps the rest.
OBJECT_TYPE = "map<string, variant>"
INNINGS_EXPR = optional_field(
    "doc",
    ".innings",
    f"array<struct<overs: array<struct<deliveries: array<{OBJECT_TYPE}>>>>>",
)
LEVEL_EXPRS = {
    "top": f"array({optional_field('doc', '', OBJECT_TYPE)})",
    "info": f"array({optional_field('doc', '.info', OBJECT_TYPE)})",
    "innings": optional_field("doc", ".innings", f"array<{OBJECT_TYPE}>"),
    "ball": flatten_deliveries(flatten_overs(INNINGS_EXPR)),
}
# Detect objects and arrays with a cast, because inferring their schema would traverse all nested values.
JSON_TYPE_EXPR = """
    CASE WHEN try_cast(value AS struct<>) IS NOT NULL THEN 'object'
         WHEN try_cast(value AS array<struct<>>) IS NOT NULL THEN 'array'
         ELSE coalesce(
             map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant(value)], 'number')
    END
"""


def profile_fields(raw_docs: DataFrame) -> DataFrame:
    """Count each key and type at the top, info, innings and ball level of every JSON object, valid or not."""
    level_structs = ", ".join(
        f"struct('{level}' AS level, {expression} AS objects)"
        for level, expression in LEVEL_EXPRS.items()
    )
    fields = (
        with_column_evaluated_once(raw_docs, "doc", "try_parse_json(body)")
        .selectExpr("doc_id", f"inline(array({level_structs}))")
        .selectExpr("doc_id", "level", "explode(objects) AS object")
        .selectExpr("doc_id", "level", "explode(object) AS (field, value)")
        .selectExpr("doc_id", "level", "field", f"{JSON_TYPE_EXPR} AS json_type")
    )
    counts_per_document = fields.groupBy(
        "doc_id", "level", "field", "json_type"
    ).count()
    return counts_per_document.groupBy("level", "field", "json_type").agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("documents")
    )
