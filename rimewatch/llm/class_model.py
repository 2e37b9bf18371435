"""A class-based bigram language model (Brown et al. 1992).

P(word | previous word) = P(its class | the previous word's class) * P(word | its class).

Tokens are ASCII-lowercased words plus one end-of-text token per text, identified by 64-bit hashes.
Frequent words are clustered individually. Rare words have too little context for that, so they are
bucketed by suffix and each bucket is clustered as a unit, which also assigns a class to
out-of-vocabulary words. Within its class, every word has its own count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, sequence

from rimewatch.llm.documents import with_doc_key
from rimewatch.llm.exchange import BOUNDARY, Exchange, cluster_words
from rimewatch.llm.weights import Features, get_most_frequent, sum_weights
from rimewatch.llm.words import (
    END,
    hash_values,
    owners,
    row_slices,
    split_words,
    use_small_batches,
)
from rimewatch.runtime import materialize

_SUFFIX_BYTES = 2
_NUM_SUFFIX_BUCKETS = 2047


@dataclass(frozen=True)
class ClassModelSettings:
    """Clustering and smoothing settings for :class:`ClassModel`.

    The ``single_words`` most frequent words are clustered individually if they occur at least
    ``min_count`` times. ``added_count`` is the additive smoothing pseudocount for every word, known
    or not. Class transitions are interpolated with the class frequencies, using ``added_pairs``
    pseudocounts per class.
    """

    exchange: Exchange = Exchange()
    single_words: int = 14_000
    min_count: int = 20
    added_count: float = 0.1
    added_pairs: float = 500.0


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``keys`` and ``pools`` hold the hash and suffix bucket of each distinct token, ``codes`` the
    dictionary index of each occurrence, and ``counts`` the number of tokens per text.
    """

    keys: np.ndarray
    pools: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def units(self, frequent_keys: pd.Index) -> np.ndarray:
        """Return each token's clustering unit id; suffix buckets precede frequent words."""
        indices = frequent_keys.get_indexer(self.keys)
        return np.where(
            indices < 0, self.pools, 1 + _NUM_SUFFIX_BUCKETS + indices
        ).astype(np.int32)[self.codes]


def _tokenize(texts: pa.Array) -> _Tokens:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    suffixes = pc.binary_slice(encoded.dictionary, -_SUFFIX_BYTES, 2**31)
    return _Tokens(
        keys=np.append(hash_values(encoded.dictionary), END),
        pools=np.append(1 + hash_values(suffixes) % _NUM_SUFFIX_BUCKETS, BOUNDARY),
        codes=words.ended(encoded.indices.to_numpy(), len(encoded.dictionary)),
        counts=words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        keys, buckets, codes, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {"key": keys, "pool": buckets, "count": np.bincount(codes)}
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` is a table of any size; the arrays are bounded by settings.

    ``transitions`` holds P(class | previous class), and ``unseen`` the probability of an unknown
    word within each class. A known word is ``10 ** weight`` times as likely as an unknown one.
    """

    vocabulary: DataFrame
    single_keys: pd.Index
    classes: np.ndarray
    transitions: np.ndarray
    unseen: np.ndarray
    train_tokens: int
    base_unseen: float

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
    ) -> Self:
        """Fit the model on all tokens of ``docs`` in two passes. Duplicate rows are all counted."""
        use_small_batches(docs.sparkSession)
        texts = with_doc_key(docs)
        pseudocount = settings.added_count
        num_classes = settings.exchange.classes
        vocabulary = materialize(
            texts.select("text")
            .mapInArrow(_count_tokens, "key long, pool long, count long")
            .groupBy("key", "pool")
            .agg(F.sum("count").alias("count"))
            .withColumn("weight", log10(col("count") / pseudocount + 1))
        )
        words = vocabulary.where(col("pool") != BOUNDARY)
        frequent_words = get_most_frequent(
            words, settings.single_words, settings.min_count
        )
        frequent_keys = pd.Index(frequent_words["key"].to_numpy())
        token_counts, type_counts = _count_unit_sizes(vocabulary, frequent_words)
        classes, bigram_counts = cluster_words(
            texts,
            lambda batch: _tokenize(batch).units(frequent_keys),
            token_counts,
            settings.exchange,
        )

        class_tokens, class_types = (
            np.bincount(classes, n, num_classes) for n in (token_counts, type_counts)
        )
        smoothed = (
            bigram_counts
            + settings.added_pairs * (class_tokens + 1) / (class_tokens + 1).sum()
        )
        return cls(
            vocabulary,
            frequent_keys,
            classes,
            transitions=smoothed / smoothed.sum(axis=1, keepdims=True),
            unseen=pseudocount / (class_tokens + pseudocount * (class_types + 1)),
            train_tokens=int(token_counts.sum()),
            base_unseen=float(
                pseudocount
                / (token_counts.sum() + pseudocount * (type_counts.sum() + 1))
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one scored row per input row, even if ``doc_id`` is null or duplicated.

        ``score`` is the log10 probability of the whole text, and ``perplexity`` the inverse
        probability per token. ``base_score`` is the score under a unigram baseline without classes.
        ``n_known`` counts the tokens seen in training. Empty text has only the end-of-text token.
        """
        frequent_keys = self.single_keys
        classes = self.classes
        log_probs = np.log10(self.transitions * self.unseen)

        def extract_features(texts: pa.Array) -> Features:
            tokens = _tokenize(texts)
            text_indices = owners(tokens.counts)
            class_ids = classes[tokens.units(frequent_keys)]
            # Each text follows the previous end-of-text token; the first wraps around to the last.
            local_scores = np.bincount(
                text_indices, log_probs[np.roll(class_ids, 1), class_ids]
            )
            return Features(
                tokens.keys[tokens.codes], text_indices, tokens.counts, local_scores
            )

        n_tokens = col("n_tokens")
        weight = col("weight")
        score = weight + col("local")
        return (
            sum_weights(docs, self.vocabulary, extract_features)
            .withColumn("repeat", explode(sequence(lit(1), "repeats")))
            .select(
                "doc_id",
                n_tokens,
                col("n_found").alias("n_known"),
                lit(self.train_tokens).cast("long").alias("train_tokens"),
                (weight + n_tokens * log10(lit(self.base_unseen))).alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / n_tokens).alias("perplexity"),
            )
        )


def _count_unit_sizes(
    vocabulary: DataFrame, frequent_words: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token and distinct-word counts for each suffix bucket and frequent word."""
    token_counts, type_counts = np.zeros((2, 1 + _NUM_SUFFIX_BUCKETS), np.int64)
    for bucket, *sizes in (
        vocabulary.groupBy("pool").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[bucket], type_counts[bucket] = sizes
    buckets = frequent_words["pool"].to_numpy()
    counts = frequent_words["count"].to_numpy()
    np.subtract.at(token_counts, buckets, counts)
    np.subtract.at(type_counts, buckets, 1)
    return np.append(token_counts, counts), np.append(type_counts, np.ones_like(counts))
