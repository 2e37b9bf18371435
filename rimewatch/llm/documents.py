"""Document keys, and helpers for filtering documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from rimewatch.functions.values import record
from rimewatch.partitioning.joins import broadcast_if_small
from rimewatch.runtime import materialize, ensure_parallelism

# Words are separated by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text hash that distinguishes different texts with a duplicate or null ``doc_id``.
VARIANT_COL = "_variant"
DOC_KEY_COLS = ("doc_id", VARIANT_COL)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def with_doc_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``DOC_KEY_COLS``, non-null ``text`` and ``extra_cols``, partitioned for all cores."""
    df = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )
    return ensure_parallelism(df, ["doc_id"], docs).withColumn(
        VARIANT_COL, xxhash64("text")
    )


def dedup_sort_key() -> Column:
    """Return a sort key on ``doc_id``, nulls last. Only rows with the same document key tie."""
    return struct(isnull("doc_id").alias("unnamed"), *DOC_KEY_COLS)


def _doc_key_matches(docs: DataFrame, keys: DataFrame) -> Column:
    text = coalesce(docs["text"], lit(""))
    doc_key = record(doc_id=docs["doc_id"].cast("long"), variant=xxhash64(text))
    return doc_key == record(doc_id=keys["doc_id"], variant=keys[VARIANT_COL])


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized table ``excluded_keys`` on ``DOC_KEY_COLS``."""
    excluded_keys = broadcast_if_small(excluded_keys.select(*DOC_KEY_COLS))
    return docs.join(excluded_keys, _doc_key_matches(docs, excluded_keys), "left_anti")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept``, deduplicated by document key.

    ``keep_flags`` holds ``DOC_KEY_COLS`` and ``kept`` for each row.
    """
    excluded_keys = materialize(
        keep_flags.groupBy(*DOC_KEY_COLS)
        .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        .filter(~col("kept") | (col("repeats") > 1))
    )
    unique_docs = exclude_documents(docs, excluded_keys)
    duplicate_keys = excluded_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated_docs = (
        docs.join(duplicate_keys, _doc_key_matches(docs, duplicate_keys), "left_semi")
        .select(
            "doc_id",
            xxhash64(text_or_empty()).alias(VARIANT_COL),
            struct("*").alias("row"),
        )
        .groupBy(*DOC_KEY_COLS)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))
