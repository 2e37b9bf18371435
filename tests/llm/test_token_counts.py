"""Test length histogram statistics against values computed from the raw lengths."""

import base64
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rimewatch.llm import queries
from rimewatch.llm.token_counts import LengthHistogram, token_count
from rimewatch.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)

# The original pre-tokenization regex published with the vocabulary.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def length_of():
    with open(vocabulary_path(queries.BYTE_RANKS), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_sample_histogram_matches_tiktoken_lengths(spark, small_dir, length_of):
    lengths = np.array(
        [length_of(text) for (text,) in read_rows(small_dir, "documents", "text")]
    )
    rows = queries.token_length_histogram(spark, small_dir).collect()
    assert {row.length: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.share_within == (lengths <= row.length).mean()


def test_counts_all_tokens_in_edge_case_texts(spark, length_of):
    extra_texts = [
        "<|endoftext|>",
        "it's  a \n\n b ",
        "a" + " " * 150_000 + "b",
        "\n" * 150_001 + "c",
    ]
    texts = [*(row[1] for row in EDGE_CASE_ROWS), *extra_texts]
    docs = make_documents(spark, enumerate([*texts, " " * 2_000_000 + "a"]))
    lengths_df = docs.select(
        "doc_id", token_count(spark, vocabulary_path(queries.BYTE_RANKS))
    )
    assert [length for _, length in sort_rows(lengths_df)] == [
        *map(length_of, texts),
        2_000_000,
    ]


def test_computes_totals_truncation_and_quantiles_per_group(spark):
    lengths_by_lang = {"en": [0, 3, 3, 3, 8, 20], None: [5, 5]}
    rows = [
        (None, "x" * length, lang)
        for lang, lengths in lengths_by_lang.items()
        for length in lengths
    ]
    histogram = LengthHistogram.of(
        with_conflicting_columns(make_documents(spark, rows)),
        F.length("text"),
        ["lang"],
    )
    assert sort_rows(histogram.totals()) == [("en", 6, 37), (None, 2, 10)]
    assert sort_rows(histogram.truncated(range(23))) == [
        (
            lang,
            limit,
            sum(min(n, limit) for n in lengths),
            sum(n > limit for n in lengths),
        )
        for lang, lengths in lengths_by_lang.items()
        for limit in range(23)
    ]
    probabilities = [0, 0.2, 0.5, 0.7, 0.99, 1]
    assert sort_rows(histogram.quantiles(probabilities)) == [
        (lang, probability, np.quantile(lengths, probability, method="inverted_cdf"))
        for lang, lengths in lengths_by_lang.items()
        for probability in probabilities
    ]


def test_empty_input_returns_no_rows(spark):
    length_col = token_count(spark, vocabulary_path(queries.BYTE_RANKS))
    histogram = LengthHistogram.of(make_documents(spark, []), length_col)
    assert histogram.totals().isEmpty() and histogram.truncated([8]).isEmpty()
