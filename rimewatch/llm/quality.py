"""Filter documents by perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from rimewatch.llm.documents import (
    DOC_KEY_COLS,
    VARIANT_COL,
    with_doc_key,
    exclude_documents,
)
from rimewatch.llm.kneser_ney import KneserNey
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join, lookup_join
from rimewatch.partitioning.quantiles import Quantile, exact_quantiles
from rimewatch.runtime import ScratchSpace, materialize


@dataclass(frozen=True)
class QualitySettings:
    """Settings for training the language model and calibrating perplexity thresholds.

    All trusted documents are split roughly 50/50 by text hash into training and held-out sets.
    Training texts are deduplicated. Their perplexity is biased low, so each language's threshold is
    the ``keep_share`` quantile of its held-out perplexity. A language with fewer than
    ``min_held_out`` held-out documents uses the ``fallback_share`` quantile of all its documents.
    Set ``max_training_docs`` for a smaller model; texts beyond that cap are also held out.
    """

    order: int = 3
    max_training_docs: int | None = None
    keep_share: float = 0.98
    min_held_out: int = 30
    fallback_share: float = 0.9


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Classify each row of ``docs``; ``trusted_ids`` holds the ``doc_id`` of known-good documents.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the language's ``max_perplexity``,
    ``kept`` (at or below that threshold) and ``in_training``. A null language forms its own group.
    Texts without words are rejected. Identical texts in a language get the same result, and
    duplicate rows are preserved. If there is no trusted text, all documents with words are kept.
    """
    return _score_and_classify(docs, trusted_ids, settings).select(
        "doc_id",
        "lang",
        "n_tokens",
        F.pow(10, "surprise").alias("perplexity"),
        F.pow(10, "limit").alias("max_perplexity"),
        "kept",
        "in_training",
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps, with all input columns."""
    rejected_df = _score_and_classify(docs, trusted_ids, settings).filter(~col("kept"))
    return exclude_documents(docs, materialize(rejected_df.select(*DOC_KEY_COLS)))


def _score_and_classify(
    docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings
) -> DataFrame:
    trusted_flags = trusted_ids.select(
        col("doc_id").cast("long"), lit(True).alias("trusted")
    ).distinct()
    with ScratchSpace() as scratch:
        doc_metadata = scratch.store(
            with_doc_key(docs, "lang")
            .drop("text")
            .join(trusted_flags, "doc_id", "left")
        )
        training_keys = (
            doc_metadata.filter(col("trusted") & (col(VARIANT_COL) < 0))
            .groupBy(VARIANT_COL)
            .agg(F.min("doc_id").alias("doc_id"))
        )
        if settings.max_training_docs is not None:
            training_keys = training_keys.orderBy(VARIANT_COL).limit(
                settings.max_training_docs
            )
        training_keys = scratch.store(training_keys)
        training_df = with_doc_key(docs).join(
            broadcast_if_small(training_keys), list(DOC_KEY_COLS), "left_semi"
        )
        scores = KneserNey.fit(training_df, settings.order).score(docs)

        # Round away floating-point differences from summation order so that identical texts tie.
        log_perplexity = F.round(-col("score") / col("n_tokens"), 6)
        training_flags = training_keys.select(VARIANT_COL, lit(True).alias("seen"))
        scored_df = materialize(
            null_safe_join(doc_metadata, scores, DOC_KEY_COLS, "inner")
            .join(training_flags, VARIANT_COL, "left")
            .withColumns({"surprise": log_perplexity, "in_training": isnotnull("seen")})
            .drop("score", "seen")
        )
    has_words = col("n_tokens") > 1
    thresholds = _compute_perplexity_thresholds(scored_df.filter(has_words), settings)
    is_kept = has_words & (col("surprise") <= col("limit"))
    return lookup_join(scored_df, thresholds, ["lang"], "doc_id").withColumn(
        "kept", is_kept
    )


def _compute_perplexity_thresholds(
    scored_df: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute each language's threshold as an exact quantile of log10 perplexity."""
    log_perplexity = col("surprise")
    held_out_log_perplexity = when(col("trusted") & ~col("in_training"), log_perplexity)
    has_enough_held_out = count(held_out_log_perplexity) >= max(
        settings.min_held_out, 1
    )
    with ScratchSpace() as scratch:
        languages = scratch.store(
            scored_df.groupBy("lang").agg(has_enough_held_out.alias("enough"))
        )
        quantile_specs = {
            "of_trusted": Quantile(
                when(col("enough"), held_out_log_perplexity), settings.keep_share
            ),
            "of_all": Quantile(
                when(~col("enough"), log_perplexity), settings.fallback_share
            ),
        }
        joined_df = lookup_join(scored_df, languages, ["lang"], "doc_id")
        quantiles = exact_quantiles(
            joined_df, ["lang"], quantile_specs, languages.count()
        )
        return materialize(
            quantiles.select("lang", coalesce(*quantile_specs).alias("limit"))
        )
