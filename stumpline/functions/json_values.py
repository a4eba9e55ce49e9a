"""Spark SQL expression builders for values in parsed documents.

Each function takes and returns SQL strings, so it can be used inside the lambdas of higher-order functions.
"""

from __future__ import annotations


def json_string(variant: str) -> str:
    """Return the variant's value if it is a JSON string, else null. A plain cast would coerce 7 to '7'."""
    return (
        f"if(schema_of_variant({variant}) = 'STRING', cast({variant} AS string), NULL)"
    )


def json_int(variant: str) -> str:
    """Return the variant's value if it is an integer that fits in 32 bits, else null."""
    return (
        f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS int), NULL)"
    )


def optional_field(variant: str, path: str, data_type: str = "variant") -> str:
    """Extract the value at `path`, or null if a path segment is missing or has the wrong type."""
    return f"try_variant_get({variant}, '${path}', '{data_type}')"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    is_well_formed = f"length({text}) = 10 AND {text} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    return f"if({is_well_formed}, try_cast({text} AS date), NULL)"


def first_date(dates: str) -> str:
    """Parse the match start date from the first element of `dates`."""
    return parse_iso_date(f"get({dates}, 0)")


def flatten_arrays(arrays: str) -> str:
    """Flatten an array of arrays, treating null inner or outer arrays as empty."""
    return f"coalesce(flatten(array_compact({arrays})), array())"


def flat_map(array: str, lambda_expr: str) -> str:
    """Apply the SQL lambda `lambda_expr` to each element of `array` and flatten the results."""
    return flatten_arrays(f"transform({array}, {lambda_expr})")


def size_or_zero(array: str) -> str:
    """Return the array size, or 0 for null."""
    return f"coalesce(array_size({array}), 0)"


def position_of(value: str, array: str) -> str:
    """Return the zero-based index of the first occurrence of `value`, or null if it is not found."""
    return f"cast(nullif(array_position({array}, {value}), 0) - 1 AS int)"


def path_key(parent_id: str, *positions: str) -> str:
    """Build a hierarchical key from a parent id and the row's nested `positions`.

    Each position is prefixed with a letter encoding its digit count, so keys sort in order of play: `m.json/a1/a9`
    precedes `m.json/a1/b10`. Unlike a sequence, this needs no coordination, and unlike a hash it cannot collide.
    """
    segments = (
        f"'/', chr(96 + length(string({position}))), string({position})"
        for position in positions
    )
    return f"concat({', '.join((parent_id, *segments))})"
