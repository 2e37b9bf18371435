"""Test the class-based language model and exchange clustering against reference counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from rimewatch.llm import exchange, queries, weights
from rimewatch.llm.class_model import ClassModel, ClassModelSettings, _tokenize
from rimewatch.llm.exchange import Exchange, find_best_class, log_likelihood
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = " "


def tokenize(text):
    return [*split_words(text), END_TOKEN]


def base_score(text, counts: Counter, smoothed_total: float) -> float:
    return sum(
        math.log10((counts[token] + 0.1) / smoothed_total) for token in tokenize(text)
    )


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, small_dir
):
    texts = dict(read_rows(small_dir, "documents", "doc_id", "text"))
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(
        token for i in texts.keys() - held_out_ids for token in tokenize(texts[i])
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = queries.class_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        tokens = tokenize(texts[row.doc_id])
        n_known = sum(token in counts for token in tokens)
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(tokens),
            n_known,
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            base_score(texts[row.doc_id], counts, smoothed_total), 1e-10
        )
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.1


def test_edge_case_scores_match_reference_class_bigram_model(spark, monkeypatch):
    monkeypatch.setattr(weights, "MAX_FREQUENT_KEYS", 20)
    monkeypatch.setattr(exchange, "_TOKENS_PER_PART", 1000)
    monkeypatch.setattr(exchange, "_PARTS_PER_TASK", 50)
    settings = ClassModelSettings(Exchange(classes=5, sweeps=2), single_words=100)
    model = ClassModel.fit(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), settings
    )
    eval_rows = [*EDGE_CASE_ROWS, (50, "never seen before")]

    vocabulary = sorted({word for row in eval_rows for word in split_words(row[1])})
    units = _tokenize(pa.array([" ".join(vocabulary)])).units(model.single_keys)
    class_by_token = dict(zip([*vocabulary, END_TOKEN], model.classes[units].tolist()))
    tokens = [token for row in EDGE_CASE_ROWS for token in tokenize(row[1])]
    token_counts = Counter(tokens)
    class_counts = Counter(map(class_by_token.get, tokens))
    class_vocab_sizes = Counter(map(class_by_token.get, token_counts))
    bigram_counts = Counter(pairwise(map(class_by_token.get, [END_TOKEN, *tokens])))

    def probability(prev_token: str, token: str) -> float:
        prev_class = class_by_token[prev_token]
        token_class = class_by_token[token]
        prior = (class_counts[token_class] + 1) / (len(tokens) + 5)
        transition = (bigram_counts[prev_class, token_class] + 500 * prior) / (
            class_counts[prev_class] + 500
        )
        return (
            transition
            * (token_counts[token] + 0.1)
            / (class_counts[token_class] + 0.1 * (class_vocab_sizes[token_class] + 1))
        )

    def score(text) -> float:
        return sum(
            math.log10(probability(*bigram))
            for bigram in pairwise([END_TOKEN, *tokenize(text)])
        )

    rows = (
        model.score(with_conflicting_columns(make_documents(spark, eval_rows)))
        .orderBy("score", "doc_id")
        .collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in eval_rows)
    assert [row.score for row in rows] == pytest.approx(
        sorted(score(row[1]) for row in eval_rows)
    )
    np.testing.assert_allclose(model.transitions.sum(axis=1), 1)


def test_clustering_separates_two_languages(spark):
    rows = [
        (n, generate_text(n, 200, "aeinrst" if n % 2 else "okulmp")) for n in range(200)
    ]
    model = ClassModel.fit(
        make_documents(spark, rows), ClassModelSettings(Exchange(classes=3))
    )
    top_classes = [
        Counter(
            model.classes[_tokenize(pa.array([text])).units(model.single_keys)]
        ).most_common(1)[0]
        for _, text in rows[:2]
    ]
    assert {class_id for class_id, _ in top_classes} == {1, 2} and all(
        count > 190 for _, count in top_classes
    )


@pytest.mark.parametrize("seed", range(5))
def test_exchange_step_selects_maximum_likelihood_class(seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 12, 300)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    membership = np.eye(4)[[0, *rng.integers(1, 4, 11)]]

    def score_move(word: int, class_id: int) -> float:
        reassigned = membership.copy()
        reassigned[word] = np.eye(4)[class_id]
        return log_likelihood(reassigned.T @ bigrams @ reassigned)

    for word in range(1, 12):
        other_membership = membership * (np.arange(12) != word)[:, None]
        neighbor_counts = (
            bigrams[word] @ other_membership,
            bigrams[:, word] @ other_membership,
            bigrams[word, word],
        )
        best_class = find_best_class(
            membership.T @ bigrams @ membership,
            membership[word].argmax(),
            *neighbor_counts
        )
        assert score_move(word, best_class) == pytest.approx(
            max(score_move(word, n) for n in (1, 2, 3))
        )


def test_model_fit_on_empty_input_returns_finite_scores(spark):
    model = ClassModel.fit(make_documents(spark, []))
    assert model.score(make_documents(spark, [])).isEmpty()
    row = model.score(make_documents(spark, [(1, "two words")])).first()
    assert row[1:5] == (3, 0, 0, 0.0) and -math.inf < row.score < 0
