"""Test Kneser-Ney scores against a recursive reference, and the classifier on held-out labels."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rimewatch.llm import ngram_cells, ngram_windows, queries, weights
from rimewatch.llm.kneser_ney import KneserNey, discounts
from rimewatch.llm.quality import QualitySettings, classify_quality, drop_low_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order: int):
        self.order, raw_counts = order, Counter()
        for tokens in map(self.framed, texts):
            for n in range(1, order + 1):
                raw_counts.update(zip(*(tokens[i:] for i in range(n))))
        del raw_counts[(START,)]
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = [
            (0, *discounts([counts_of_counts[n, count] for count in (1, 2, 3, 4)]))
            for n in range(1, order + 1)
        ]

    @staticmethod
    def framed(text) -> tuple:
        return (START, *split_words(text, lower=False), END)

    def probability(self, context: tuple, word: str) -> float:
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        lower_order_prob = (
            self.probability(context[1:], word) if context else uniform_prob
        )
        counts = self.followers.get(context)
        discount = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        count = counts.get(word, 0)
        discounted_mass = sum(discount[min(n, 3)] for n in counts.values())
        return (
            count - discount[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def score(self, text) -> float:
        tokens = self.framed(text)
        ngrams = (
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return sum(math.log10(self.probability(*ngram)) for ngram in ngrams)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 0, 0]) == discounts([9, 1, 50, 1]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(
    "order, frequent, filter_words", [(1, 10, 1), (3, 50, 64), (4, 1, 2**20)]
)
def test_scores_from_joined_weights_match_reference_model(
    spark, monkeypatch, order, frequent, filter_words
):
    monkeypatch.setattr(weights, "MAX_FREQUENT_KEYS", frequent)
    monkeypatch.setattr(weights, "_MAX_FILTER_WORDS", filter_words)
    monkeypatch.setattr(weights, "_KEYS_PER_SHARD", 2000)
    monkeypatch.setattr(weights, "_COPIED_KEYS_PER_DOC", 3000)
    train_texts = [generate_text(n, 3 * n) for n in range(60)] + [None, "One", "One"]
    texts = [
        *train_texts[:5],
        generate_text(99, 300),
        None,
        "new Words here",
        "One One One One",
    ]
    reference = ReferenceNgramModel(train_texts, order)
    context = ReferenceNgramModel.framed(train_texts[9])[: order - 1]
    total_prob = sum(
        reference.probability(context, word) for word in [*reference.followers[()], "?"]
    )
    assert total_prob == pytest.approx(1)

    model = KneserNey.fit(make_documents(spark, enumerate(train_texts)), order)
    rows = (
        model.score(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts)), 1e-9
    )


def test_salting_hot_contexts_and_batching_preserve_scores(
    spark, monkeypatch, stored_plans
):
    order = 4
    monkeypatch.setattr(ngram_windows, "_TOKENS_PER_CELL", 300)
    monkeypatch.setattr(ngram_cells, "_ASKED_TOKENS_PER_TASK", 70)
    monkeypatch.setattr(ngram_cells, "_MIN_WAVE_BYTES", 48_000)
    train_texts = [generate_text(n, 2 * n) for n in range(40)] + [
        f"so it goes {n % 9}" for n in range(400)
    ]
    texts = [
        *train_texts[30:45],
        generate_text(99, 300),
        None,
        "so it",
        "it goes so it goes 3",
        "new Words",
    ]
    model = KneserNey.fit(make_documents(spark, enumerate(train_texts)), order)
    docs = make_documents(spark, [*enumerate(texts), (0, texts[0])])
    rows = model.score(docs).orderBy("doc_id").collect()
    expected = list(map(ReferenceNgramModel(train_texts, order).score, texts))
    assert [row.score for row in rows] == pytest.approx(expected, 1e-9)
    assert len(model.cells.layout.value.hot) >= 4
    assert sum("MapInArrow answer" in plan for plan in stored_plans) > 1


def test_stored_model_scales_with_vocabulary_not_ngram_count(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(map(str, rng.integers(100, size=200))) for _ in range(50)]
    model = KneserNey.fit(make_documents(spark, enumerate(texts)))
    assert model.table.count() < 110 and model.below.count() < 110


def test_window_packing_round_trips_at_rank_boundaries():
    ranked_keys = pd.Index(np.arange(2**18) * 3)
    layout = ngram_windows.WindowLayout(3, 1, 1, ranked_keys[:0], ranked_keys, 0)
    ranks = [[0, 250, 251, 255], [2**16 - 1, 2**16, 2**18 - 1, 2**18], [-7, 1, 2, 3]]
    windows = np.array(ranks) * 3
    batch = pa.record_batch(layout.pack(windows, np.array([1, 3])))
    np.testing.assert_array_equal(layout.unpack(batch), windows)
    np.testing.assert_array_equal(layout.unpack(batch[1:]), windows[:, 1:])


def test_keys_are_shuffled_only_as_lists(spark, stored_plans):
    docs = make_documents(spark, [(n, generate_text(n, 30)) for n in range(9)])
    KneserNey.fit(docs, order=1).score(docs)
    shuffle_keys = re.findall(r"Exchange \w+\((.*?)\)", stored_plans[-1])
    assert sum("cell" in keys for keys in shuffle_keys) == 2 and "key" not in "".join(
        shuffle_keys
    )


def test_per_language_perplexity_threshold_separates_held_out_labels(spark, medium_dir):
    results_pdf = (
        queries.quality_verdicts(spark, medium_dir).toPandas().set_index("doc_id")
    )
    assert len(results_pdf) == len(read_rows(medium_dir, "documents", "doc_id"))
    results_pdf["quality"] = pd.Series(
        dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    )
    held_out_pdf = results_pdf[~results_pdf["in_training"]]
    keep_rates = held_out_pdf.groupby("quality")["kept"].mean()
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2
    for lang, lang_pdf in results_pdf.groupby("lang"):
        trusted_pdf = held_out_pdf[
            (held_out_pdf["lang"] == lang) & (held_out_pdf["quality"] == 1)
        ]
        calibration_pdf, quantile = (
            (trusted_pdf, 0.98) if len(trusted_pdf) >= 30 else (lang_pdf, 0.9)
        )
        threshold = 10 ** np.log10(calibration_pdf["perplexity"]).quantile(quantile)
        np.testing.assert_allclose(lang_pdf["max_perplexity"], threshold)


def test_classifies_edge_case_rows_and_drops_low_quality(spark, no_broadcasts):
    junk_row = (20, " ".join(f"x{n}###" for n in range(50)), "en", "a")
    clean_rows = [(n, generate_text(n, 80), "en", "a") for n in range(100, 160)]
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, junk_row, *clean_rows])
    )
    trusted_df = make_documents(
        spark, [*clean_rows, *clean_rows[:3], (None, ""), (999, "")]
    )
    settings = QualitySettings(max_training_docs=10, keep_share=1.0)
    results = classify_quality(docs, trusted_df, settings).collect()
    assert (
        len(results) == docs.count() and sum(row.in_training for row in results) == 10
    )
    kept_ids = [row.doc_id for row in results if row.kept]
    assert {2, 3, 4, 20}.isdisjoint(kept_ids) and set(range(100, 160)) <= set(kept_ids)

    filtered_df = drop_low_quality(docs, trusted_df, settings)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(kept_ids)


def test_model_trains_on_all_trusted_documents_not_held_out(spark):
    docs = make_documents(
        spark, [(n, f"word{n} of{n % 7}", "en", "a") for n in range(9000)]
    )
    train_texts = dict(
        docs.where("xxhash64(text) < 0").select("doc_id", "text").collect()
    )
    results = (
        classify_quality(docs, docs, QualitySettings(order=1))
        .orderBy("doc_id")
        .collect()
    )
    assert {row.doc_id for row in results if row.in_training} == set(train_texts)
    score = ReferenceNgramModel(train_texts.values(), 1).score("word0 of0")
    assert results[0].perplexity == pytest.approx(10 ** (-score / 3), 1e-5)


def test_empty_trusted_set_keeps_all_non_empty_documents(spark):
    empty_df = make_documents(spark, [])
    docs = make_documents(spark, [(1, "a b"), (2, "c"), (3, "")])
    results_df = classify_quality(docs, empty_df).select("doc_id", "kept")
    assert sort_rows(results_df) == [(1, True), (2, True), (3, False)]
