"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu an en or is té ñu".split()
# Input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row score kept digest run serial size tokens shard slot part rows label tile pivot start length ids spans "
    "host path paths n_words n_shingles suspect position carried _salt _cell _draw _lane"
).split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, blank, Unicode and very long texts; null, extreme and repeated ids; duplicate rows."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "İstanbul ÄÖ ß e\u0301 \U0001f600 日本語\u00a0x \x00 ＡＢ"),
        (-5, prose(-5, 60_000)),
        (-6, "y" * 50_000),
        (-7, prose(7001, 30)),
        (-7, prose(7001, 30)),
        (-8, prose(8001, 30)),
        (-8, prose(8002, 30)),
        (None, prose(9001, 30)),
        (None, prose(9002, 30)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "two words"),
    ]


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with extra columns that expose column name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.select(
        "*",
        *(
            F.lit("own").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_table(
    data_dir: object, table_name: str, rows: Sequence[Sequence], **dtypes: str
) -> str:
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    pq.write_table(pa.table(columns), f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
