"""Compute token budgets from an exact histogram of tokenized document lengths.

Texts are tokenized once and only their lengths are aggregated. A corpus of T tokens has at most
sqrt(2 T) + 1 distinct lengths, a few million at any practical size, so all other statistics are
derived from the suffix sums of that small table.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    when,
)

from rimewatch.llm.vocabularies import read_vocabulary
from rimewatch.llm.words import text_slices
from rimewatch.runtime import materialize

# Pre-tokenization pattern for byte-level BPE, written to avoid backtracking.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# The encoder overflows its stack on very long runs of non-trailing whitespace. Split the text
# before the last character of such a run, where the pattern would split it anyway.
_LONG_GAP_CHARS = 100_000
_LONG_GAP = regex.compile(
    rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{_LONG_GAP_CHARS},}}+(?=.)"
)


def _split_at_long_gaps(text: str) -> Iterator[str]:
    start = 0
    for gap in _LONG_GAP.finditer(text) if len(text) > _LONG_GAP_CHARS else ():
        yield text[start : gap.end() - 1]
        start = gap.end() - 1
    yield text[start:]


def token_count(spark: SparkSession, ranks_path: str, text_col: str = "text") -> Column:
    """Count the tokens in each full text using the byte-level BPE from a ``.tiktoken`` rank file.

    Nulls are treated as empty strings, and special tokens are encoded as ordinary text.
    """
    lines = map(bytes.split, read_vocabulary(spark, ranks_path).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = spark.sparkContext.broadcast(
        tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    )

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoding.value.encode_ordinary
        for batch in text_slices(batches):
            texts = (
                (text or b"").decode(errors="replace") for text in batch.to_pylist()
            )
            counts = [
                sum(len(encode(segment)) for segment in _split_at_long_gaps(text))
                for text in texts
            ]
            yield pa.array(counts, pa.int64())

    return count_tokens(col(text_col).cast("binary"))


@dataclass(frozen=True)
class LengthHistogram:
    """A materialized ``table`` with one row per ``by`` group and distinct ``length``.

    ``n_docs`` counts documents of exactly that length; ``docs_from`` and ``tokens_from`` cover those
    of at least that length. ``truncated_tokens`` is how many of ``total_tokens`` remain after
    truncating to that length, and ``share_within`` is the fraction of ``total_docs`` that fit
    without truncation. Duplicate rows are all counted, null keys form their own group, and empty
    input yields empty results.
    """

    table: DataFrame
    by: tuple[str, ...]

    @classmethod
    def of(
        cls, docs: DataFrame, length: Column, group_cols: Sequence[str] = ()
    ) -> Self:
        """Build a histogram of ``docs`` by a ``length`` expression such as :func:`token_count`."""
        lengths = docs.select(*group_cols, length.alias("length"))
        counts = lengths.groupBy(*group_cols, "length").agg(count("*").alias("n_docs"))
        group_window = Window.partitionBy(*group_cols)
        suffix_window = group_window.orderBy(desc("length")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        n_docs = col("n_docs")
        n_tokens = col("n_docs") * col("length")
        window_sums = {
            "docs_from": F.sum(n_docs).over(suffix_window),
            "tokens_from": F.sum(n_tokens).over(suffix_window),
            "total_docs": F.sum(n_docs).over(group_window),
            "total_tokens": F.sum(n_tokens).over(group_window),
        }
        cumulative_share = (col("total_docs") - col("docs_from") + n_docs) / col(
            "total_docs"
        )
        derived_cols = {
            "truncated_tokens": _truncated_token_total(col("length")),
            "share_within": cumulative_share,
        }
        return cls(
            materialize(counts.withColumns(window_sums).withColumns(derived_cols)),
            tuple(group_cols),
        )

    def totals(self) -> DataFrame:
        """Return ``total_docs`` and ``total_tokens`` for each group."""
        min_length_df = self.table.filter(col("docs_from") == col("total_docs"))
        return min_length_df.select(*self.by, "total_docs", "total_tokens")

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the smallest ``length`` that covers each requested ``share`` of documents."""
        return (
            self.table.withColumn(
                "share", explode(lit([float(p) for p in probabilities]))
            )
            .filter(col("share_within") >= col("share"))
            .groupBy(*self.by, "share")
            .agg(F.min("length").alias("length"))
        )

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Compute truncation statistics for each context length ``limit``.

        ``truncated_tokens`` counts the tokens retained and ``docs_cut`` the documents truncated.
        """
        limit = col("limit")

        def get_value_at_next_length(value: Column, default: Column) -> Column:
            length_over_limit = when(col("length") > limit, col("length"))
            return coalesce(min_by(value, length_over_limit), default)

        return (
            self.table.withColumn(
                "limit", explode(lit(list(limits)).cast("array<long>"))
            )
            .groupBy(*self.by, "limit")
            .agg(
                get_value_at_next_length(
                    _truncated_token_total(limit), F.max("total_tokens")
                ).alias("truncated_tokens"),
                get_value_at_next_length(col("docs_from"), lit(0)).alias("docs_cut"),
            )
        )


def _truncated_token_total(limit: Column) -> Column:
    """Return total tokens after truncating documents of at least this row's length to ``limit``."""
    truncated_length = least(limit, col("length"))
    return (
        col("total_tokens") - col("tokens_from") + truncated_length * col("docs_from")
    )
