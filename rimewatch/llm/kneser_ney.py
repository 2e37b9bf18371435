"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998), built by count joins.

Let h be a context, h' that context without its first word, D the discounts and a the adjusted
counts::

    P(w | h) = (a(hw) - D(a(hw))) / a(h*) + backoff(h) * P(w | h')

In log space this telescopes into a sum over the n-grams of a text. Each n-gram seen in training
contributes the log ratio of its probability to its backoff-only estimate, plus the log backoff
applied when it is the next word's context. Together these form its ``weight``, so scoring is a
join and a sum.

This covers unigrams and n-grams with very frequent contexts. All other n-grams can use just their
context suffix as the join key, which :mod:`rimewatch.llm.ngram_cells` does with far less disk
usage. Summing the two parts gives the exact model.

Tokens are case-sensitive words plus one end-of-text token. N-grams are keyed by 64-bit hashes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    when,
    xxhash64,
)

from rimewatch.llm.documents import DOC_KEY_COLS, with_doc_key
from rimewatch.llm.ngram_cells import NgramCells
from rimewatch.llm.ngram_windows import EMPTY_CONTEXT_KEY, WindowLayout, build_windows
from rimewatch.llm.weights import Features, sum_weights
from rimewatch.llm.words import START, use_small_batches
from rimewatch.partitioning.joins import broadcast_if_small
from rimewatch.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    ScratchSpace,
    materialize,
    session_settings,
)

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = counts_of_counts
    if not all(n):
        return _DEFAULT_DISCOUNTS
    scale = n[0] / (n[0] + 2 * n[1])
    estimates = tuple(
        count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """A fitted model. Scoring rereads the training documents, so they must not change.

    ``table`` stores the key, count and weight of the shared n-grams, and ``below`` the lower-order
    probabilities that ``cells`` needs from them. ``unknown`` is log10 P(out-of-vocabulary word).
    """

    table: DataFrame
    below: DataFrame
    cells: NgramCells
    discounts: Sequence[tuple[float, ...]]
    order: int
    unknown: float

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> Self:
        """Fit on all n-grams in ``docs``. With an empty corpus, each token has probability 1."""
        spark = docs.sparkSession
        texts = with_doc_key(docs).select("text", xxhash64(*DOC_KEY_COLS).alias("lot"))
        use_small_batches(spark)
        with ScratchSpace() as scratch, session_settings(
            spark, SHUFFLE_CLEANUP_SETTINGS
        ):
            cells = NgramCells(
                texts, spark.sparkContext.broadcast(WindowLayout.plan(texts, order))
            )
            cell_stats = scratch.store(cells.census())
            ngrams = _compute_adjusted_counts(cell_stats, scratch)
            discounts_by_order, vocab_size = _estimate_discounts(
                ngrams, cell_stats, order
            )
            discounted, contexts = _apply_discounts(ngrams, discounts_by_order, scratch)
            uniform_prob = 1 / (vocab_size + 1)
            interpolated = _interpolate_probabilities(
                discounted, order, uniform_prob, scratch
            )
            lookup_keys = cell_stats.filter(col("extended") > 0).select("cell", "key")
            lower_probs = materialize(
                lookup_keys.join(interpolated.select("key", "probability"), "key")
            )
            table = materialize(
                interpolated.select("key", "count", "weight")
                .union(contexts.select("context", "uses", log10("backoff")))
                .groupBy("key")
                .agg(F.max("count").alias("count"), F.sum("weight").alias("weight"))
            )
        empty_context = table.filter(col("key") == EMPTY_CONTEXT_KEY).first()
        oov_log_prob = math.log10(uniform_prob) + (
            empty_context["weight"] if empty_context else 0.0
        )
        return cls(table, lower_probs, cells, discounts_by_order, order, oov_log_prob)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens`` and ``score``, the text's total log10 probability, per ``DOC_KEY_COLS``."""
        with ScratchSpace() as scratch, session_settings(
            docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS
        ):
            sums = self._shared_sums(docs).withColumn(
                "score", col("weight") + col("local")
            )
            if self.order == 1:
                return sums.select(*DOC_KEY_COLS, "n_tokens", "score")
            partial_scores = sums.select(*DOC_KEY_COLS, "n_tokens", "repeats", "score")
            for batch in self.cells.waves(docs, sums, self.below, self.discounts):
                partial_scores = partial_scores.unionByName(
                    scratch.store(batch), allowMissingColumns=True
                )
            score = F.max("score") + coalesce(
                F.sum("weight") / F.max("repeats"), lit(0.0)
            )
            agg_exprs = F.max("n_tokens").alias("n_tokens"), score.alias("score")
            return materialize(partial_scores.groupBy(*DOC_KEY_COLS).agg(*agg_exprs))

    def _shared_sums(self, docs: DataFrame) -> DataFrame:
        broadcast_layout = self.cells.layout
        oov_log_prob = self.unknown

        def extract_features(texts: pa.Array) -> Features:
            layout = broadcast_layout.value
            windows, window_text_ids = build_windows(texts, layout.order)
            keys = [np.full(len(texts), START)]
            text_ids = [np.arange(len(texts), dtype=window_text_ids.dtype)]
            for n, ngrams in enumerate(layout.grams(windows), start=1):
                lookup_mask = ngrams.shared
                if 1 < n < layout.order:
                    lookup_mask = lookup_mask | layout.is_hot(ngrams.key)
                keys.append(ngrams.key[lookup_mask])
                text_ids.append(window_text_ids[lookup_mask])
            n_tokens = np.bincount(window_text_ids)
            keys = np.concatenate(keys)
            text_ids = np.concatenate(text_ids)
            return Features(keys, text_ids, n_tokens, n_tokens * oov_log_prob)

        return sum_weights(docs, self.table, extract_features)


def _compute_adjusted_counts(cell_stats: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the shared n-grams with ``adjusted``, the number of distinct preceding words.

    Highest-order n-grams and those that start a text have none, so they keep their raw count.
    """
    raw_counts = scratch.store(
        cell_stats.filter(isnotnull("key"))
        .groupBy("n", "key", "context", "lower")
        .agg(F.sum("count").alias("count"), F.sum("extended").alias("extended"))
    )
    extensions = raw_counts.filter(col("n") > 1).groupBy(col("lower").alias("key"))
    ngrams = raw_counts.join(
        extensions.agg(F.count("*").alias("longer")), "key", "left"
    )
    n_preceding = col("extended") + coalesce("longer", lit(0))
    ngrams = ngrams.withColumn(
        "adjusted", when(n_preceding > 0, n_preceding).otherwise(col("count"))
    )
    ngrams = scratch.store(ngrams.drop("extended", "longer"))
    scratch.release(raw_counts)
    return ngrams


def _estimate_discounts(
    ngrams: DataFrame, cell_stats: DataFrame, order: int
) -> tuple[list[tuple[float, ...]], int]:
    """Return the discounts for each order and the vocabulary size."""
    shared = ngrams.select("n", least("adjusted", lit(5)), lit(1))
    local = cell_stats.filter(isnull("key")).select("n", "adjusted", "grams")
    histogram = local.union(shared).groupBy("n", "adjusted").sum("grams").collect()
    counts_of_counts = {(n, count): total for n, count, total in histogram}
    discounts_by_order = [
        discounts([counts_of_counts.get((n, count), 0) for count in (1, 2, 3, 4)])
        for n in range(1, order + 1)
    ]
    return discounts_by_order, sum(
        total for (n, _), total in counts_of_counts.items() if n == 1
    )


def _apply_discounts(
    ngrams: DataFrame,
    discounts_by_order: Sequence[tuple[float, ...]],
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Compute each n-gram's discounted probability (``own``) and each context's ``backoff``."""
    index = 3 * (col("n") - 1) + least("adjusted", lit(3)) - 1
    discount = get(
        lit([value for values in discounts_by_order for value in values]),
        index.cast("int"),
    )
    contexts = scratch.store(
        ngrams.groupBy("context").agg(
            F.sum("count").alias("uses"),
            F.sum("adjusted").alias("total"),
            (F.sum(discount) / F.sum("adjusted")).alias("backoff"),
        )
    )
    discounted_prob = ((col("adjusted") - discount) / col("total")).alias("own")
    joined = ngrams.join(broadcast_if_small(contexts), "context")
    return (
        joined.select("n", "key", "lower", "count", "backoff", discounted_prob),
        contexts,
    )


def _interpolate_probabilities(
    ngrams: DataFrame, order: int, uniform_prob: float, scratch: ScratchSpace
) -> DataFrame:
    """Compute each n-gram's ``probability`` and its log10 ratio to the backoff term (``weight``)."""
    discounted_prob = col("own")
    backoff_prob = col("backoff") * col("below")
    columns = (discounted_prob + backoff_prob).alias("probability"), log10(
        1 + discounted_prob / backoff_prob
    ).alias("weight")
    levels = []
    for n in range(1, order + 1):
        level = ngrams.filter(col("n") == n)
        if levels:
            lower_probs = levels[-1].select("key", "probability").toDF("lower", "below")
            level = level.join(lower_probs, "lower")
        else:
            level = level.withColumn("below", lit(uniform_prob))
        levels.append(scratch.store(level.select("key", "count", *columns)))
    return reduce(DataFrame.unionByName, levels)
