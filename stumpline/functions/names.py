"""Normalisation and fuzzy matching helpers for team and player names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stumpline.scale.workers import pickle_module_by_value

pickle_module_by_value(__name__)


def _compose_and_lower(names: pd.Series) -> pd.Series:
    return names.astype("string").str.normalize("NFC").str.lower()


def normalize_name(column: str) -> Column:
    """Trim a name, normalise it to Unicode NFC and lowercase it, preserving accents and inner spaces.

    Spark has no built-in Unicode normalisation, so a pandas UDF is used for non-ASCII names only.
    """
    name = F.trim(column)
    non_ascii_name = F.when(F.octet_length(name) > F.length(name), name)
    return F.coalesce(
        F.pandas_udf(_compose_and_lower, "string")(non_ascii_name), F.lower(name)
    )


def typo_keys(column: str) -> Column:
    """Generate blocking keys for fuzzy matching: the name and every variant with one surname character deleted.

    Two spellings that differ by a single typo share a key. Initials are left unchanged because they are the only
    way to distinguish relatives.
    """
    return F.expr(
        f"array_distinct(transform(sequence(instr({column}, ' ') + 1, length({column}) + 1), "
        f"at -> overlay({column}, '', at, 1)))"
    )
