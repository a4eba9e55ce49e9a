"""Parse the JSON text of match documents. Malformed documents are flagged and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.json_values import flatten_arrays, json_string

# `{text}` marks fields that must be JSON strings. Variant fields accept any value without invalidating the document.
DOCUMENT_SCHEMA_TEMPLATE = """
    meta variant,
    info struct<
        event: struct<name: {text}, match_number: int, `group`: variant>,
        match_type: {text}, venue: {text}, city: {text}, gender: {text}, team_type: {text}, overs: int,
        dates: array<{text}>,
        teams: array<variant>,
        players: map<string, array<{text}>>,
        outcome: struct<
            winner: {text}, bowl_out: {text}, eliminator: {text}, method: {text}, result: {text},
            `by`: struct<runs: int, innings: int, wickets: int>>,
        balls_per_over: variant, match_type_number: variant, toss: variant, player_of_match: variant,
        officials: variant>,
    innings array<struct<
        team: {text},
        overs: array<struct<
            `over`: int,
            deliveries: array<struct<
                batter: {text}, bowler: {text}, non_striker: {text},
                runs: struct<batter: int, extras: int>,
                extras: map<string, int>,
                wickets: array<struct<player_out: {text}, kind: {text}>>>>>>>>,
    unparsed string
"""
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'unparsed')"
)
# Matches a number, boolean, array or object that Spark has coerced to a string.
NON_STRING_JSON_PATTERN = (
    r'^(?:[\[{"]|(?:true|false|-?Infinity|-?[0-9.]+(?:[eE][-+]?[0-9]+)?)$)'
)


def parse_documents(raw_docs: DataFrame) -> DataFrame:
    """Parse `body` and add the `meta`, `info`, `innings` and `malformed` columns.

    A body is malformed unless it is a JSON object whose field types match the schema. Non-string elements of
    `info.teams` are replaced with null, preserving array positions.
    """
    parsed_docs = with_column_evaluated_once(raw_docs, "doc", _from_json("string"))
    is_malformed = f"""
        CASE WHEN doc IS NULL OR doc.unparsed IS NOT NULL THEN true
             WHEN doc.info IS NULL AND doc.innings IS NULL THEN body NOT RLIKE r'^\\s*\\{{'
             ELSE {_has_non_string_value()} END
    """
    documents = parsed_docs.selectExpr(
        "* EXCEPT (doc)",
        f"{is_malformed} AS malformed",
        "doc.meta",
        "doc.info",
        "doc.innings",
    )
    team_names = F.expr(f"transform(info.teams, team -> {json_string('team')})")
    return documents.withColumn("info", F.col("info").withField("teams", team_names))


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer would inline the expression into every filter that references it, but cannot push those filters
    through a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def flatten_overs(innings: str) -> str:
    return flatten_arrays(f"{innings}.overs")


def flatten_deliveries(overs: str) -> str:
    return flatten_arrays(f"{overs}.deliveries")


def flatten_wickets(deliveries: str) -> str:
    return flatten_arrays(f"{deliveries}.wickets")


def with_play_arrays(documents: DataFrame) -> DataFrame:
    """Add the `all_overs`, `all_balls` and `all_wickets` arrays, each flattened across the whole match."""
    return (
        documents.selectExpr("*", f"{flatten_overs('innings')} AS all_overs")
        .selectExpr("*", f"{flatten_deliveries('all_overs')} AS all_balls")
        .selectExpr("*", f"{flatten_wickets('all_balls')} AS all_wickets")
    )


def _from_json(text_type: str) -> str:
    return f"from_json(body, '{DOCUMENT_SCHEMA_TEMPLATE.format(text=text_type)}', {STRICT_JSON_OPTIONS})"


def _has_non_string_value() -> str:
    """Return SQL that checks whether any text field of `doc` holds a non-string JSON value.

    Spark reads both 7 and "7" as the string '7'. Only the rare documents with such ambiguous values are parsed
    again, using variants to preserve the JSON type of each text field.
    """
    has_ambiguous_value = _any_text_matches(
        "doc", f"text RLIKE r'{NON_STRING_JSON_PATTERN}'", prepare="array_distinct"
    )
    has_type_mismatch = _any_text_matches(
        "typed", "schema_of_variant(text) NOT IN ('STRING', 'VOID')"
    )
    return f"if({has_ambiguous_value}, exists(array({_from_json('variant')}), typed -> {has_type_mismatch}), false) IS TRUE"


def _any_text_matches(doc: str, condition: str, prepare: str = "") -> str:
    info = f"{doc}.info"
    outcome = f"{doc}.info.outcome"
    wickets = flatten_wickets("balls")
    text_arrays = f"""array(
        array({info}.event.name, {info}.match_type, {info}.venue, {info}.city, {info}.gender, {info}.team_type),
        array({outcome}.winner, {outcome}.bowl_out, {outcome}.eliminator, {outcome}.method, {outcome}.result),
        {info}.dates, {flatten_arrays(f"map_values({info}.players)")}, {doc}.innings.team,
        balls.batter, balls.bowler, balls.non_striker, {wickets}.player_out, {wickets}.kind)"""
    deliveries = flatten_deliveries(flatten_overs(f"{doc}.innings"))
    return f"exists(array({deliveries}), balls -> exists({prepare}({flatten_arrays(text_arrays)}), text -> {condition}))"
