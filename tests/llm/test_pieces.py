"""Test the piece transducer against the SentencePiece library."""

import math
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from rimewatch.llm import queries
from rimewatch.llm.piece_transducer import PieceTransducer
from rimewatch.llm.pieces import PieceCodec
from rimewatch.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    read_rows,
    with_conflicting_columns,
)

FRAGMENTS = [*" ▁\n\ta=ﬁ🧊", "  ", " " * 17, "ab", "the", "ing", "--", "<s>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4) | st.text("aeinrst")
).map("".join)


@cache
def machines(
    variant: str,
) -> tuple[PieceTransducer, sentencepiece.SentencePieceProcessor]:
    """Build the transducer and reference processor for the public model or a variant of it."""
    model_bytes = Path(vocabulary_path(queries.PIECE_MODEL)).read_bytes()
    model = model_format.ModelProto.FromString(model_bytes)
    if variant == "squeezing":
        model.normalizer_spec.remove_extra_whitespaces = True
    elif variant == "folding":
        normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nfkc_cf")
        spec = model_format.NormalizerSpec.FromString(
            normalizer.serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    elif variant == "bare":
        model.normalizer_spec.add_dummy_prefix = model.trainer_spec.byte_fallback = (
            False
        )
        del model.pieces[3:259]
    elif variant == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -math.log(piece_id + 2)
    model_bytes = model.SerializeToString()
    return PieceTransducer(model_bytes), sentencepiece.SentencePieceProcessor(
        model_proto=model_bytes
    )


@pytest.mark.parametrize("variant", ["public", "squeezing", "folding", "bare"])
@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=5, max_size=20))
def test_shortest_path_encoding_matches_sentencepiece_bpe(variant, texts):
    transducer, reference = machines(variant)
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    if variant != "squeezing":
        assert transducer.decode(ids).to_pylist() == list(
            map(reference.decode, ids.to_pylist())
        )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(text=TEXTS)
def test_unigram_encoding_likelihood_matches_sentencepiece(text):
    transducer, reference = machines("unigram")
    actual = transducer.encode(pa.array([text]))[0].as_py()
    expected = reference.encode(text)
    assert reference.decode(actual) == reference.decode(expected)
    assert sum(map(reference.get_score, actual)) == pytest.approx(
        sum(map(reference.get_score, expected))
    )


def test_decode_handles_control_ids_unknown_ids_and_invalid_utf8():
    transducer, reference = machines("public")
    word_id = reference.piece_to_id("▁the")
    lead_byte_id = reference.piece_to_id("<0xC3>")
    ids = pa.array(
        [[1, word_id, 2], [word_id, lead_byte_id], [word_id, 10**6, None], None, []]
    )
    assert transducer.decode(ids).to_pylist() == ["the", "the�", "the ⁇  ⁇ ", "", ""]


def test_sample_encodings_match_sentencepiece(spark, medium_dir):
    texts = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    rows = queries.piece_encodings(spark, medium_dir).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["piece_ids"] == machines("public")[1].encode(texts[row["doc_id"]])
        assert row["lossless"] and row["n_pieces"] == len(row["piece_ids"])


def test_edge_case_rows_round_trip(spark):
    codec = PieceCodec.load(spark, f"file://{vocabulary_path(queries.PIECE_MODEL)}")
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (40, "a▁b")])
    )
    rows = codec.decode(
        codec.encode(docs.withColumnRenamed("lang", "piece_ids"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        row.weight == "extra" for row in rows
    )
    for row in rows:
        expected = ("a b", False) if row.doc_id == 40 else (row.text or "", True)
        assert (row.decoded, row.lossless) == expected
    assert codec.decode(codec.encode(make_documents(spark, []))).isEmpty()
