"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "_variant _salt _right_source key count weight row rank size level target copies kept score "
    "length recipe fingerprint root limit host template content n_tokens repeats".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def generate_text(seed: int, n_words: int, alphabet: str = "aeinrst") -> str:
    """Generate Zipf-distributed text in a synthetic language identifiable by its alphabet."""
    rng = random.Random(alphabet)
    vocabulary = ["".join(rng.choices(alphabet, k=2 + n % 5)) for n in range(400)]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(2, 40), "en", "b"),
    (None, generate_text(3, 50), None, None),
    (None, generate_text(4, 30), "en", "a"),
    (-7, generate_text(4, 30), "en", "a"),
    (2, None, None, "b"),
    (3, "", "en", None),
    (4, " \t\n\v\f\r", "en", "B"),
    (5, "One", "de", "é"),
    (6, "two WORDS", "de", ""),
    (7, "ÄÖ İ ß 冷蔵 🧊\x00 \x1c\x85 end\n", "xx", "🧊"),
    (8, generate_text(5, 150_000), "en", "a"),
    (9, "z" * 300_000, "en", "b"),
    (2**63 - 1, generate_text(6, 20), "en", "a"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples with optional language and source."""
    records = [
        dict(zip(SCHEMA.names, (*row, *("en", "a")[len(row) - 2 :]))) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        os.path.join(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def run_sql(sql: str, data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            name, pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
        )
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as a sorted list of tuples, with nulls last."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
