"""Predefined corpus jobs. Each takes a SparkSession and a directory of input tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, transform, when

from rimewatch.llm.chunk_dedup import find_exact_duplicates
from rimewatch.llm.class_model import ClassModel
from rimewatch.llm.mixing import allocate_copies, cyclic_weights
from rimewatch.llm.pieces import PieceCodec
from rimewatch.llm.pivot_search import PivotIndex
from rimewatch.llm.quality import classify_quality
from rimewatch.llm.simhash import find_near_duplicates
from rimewatch.llm.site_templates import extract_main_text
from rimewatch.llm.token_counts import LengthHistogram, token_count
from rimewatch.llm.vocabularies import vocabulary_path
from rimewatch.runtime import ensure_parallelism
from rimewatch.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents manually labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product matches for every 100th id, with components quantised to 1/1024."""

    def quantise(component: Column) -> Column:
        return when(F.abs(component) < math.inf, floor(1024 * component.cast("double")))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex.build(vectors).search(queries, k=10)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained with 10% of them held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    scores = ClassModel.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix with cyclic source weights of 5, 2 and 1."""
    return allocate_copies(
        _read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    )


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and SentencePiece ids, verified by round-trip decoding."""
    codec = PieceCodec.load(docs.sparkSession, vocabulary_path(PIECE_MODEL))
    return codec.encode(
        ensure_parallelism(docs.select("doc_id", "text"), ["doc_id"], docs)
    ).drop("text")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece ids."""
    return encoded_documents(_read_documents(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and truncated token total for each token length."""
    docs = ensure_parallelism(_read_documents(spark, data_dir), ["doc_id"])
    return LengthHistogram.of(
        docs, token_count(spark, vocabulary_path(BYTE_RANKS))
    ).table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on trusted documents."""
    return classify_quality(
        _read_documents(spark, data_dir), trusted_ids(spark, data_dir)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir))
