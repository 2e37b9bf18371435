"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve the schema of ``documents``. Run it as a job with
``spark-submit corpus_pipeline.py <tables> <output>``.
"""

import argparse
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from rimewatch.llm.chunk_dedup import drop_exact_duplicates
from rimewatch.llm.mixing import mix_sources, cyclic_weights
from rimewatch.llm.quality import drop_low_quality
from rimewatch.llm.queries import SOURCE_WEIGHTS, encoded_documents, trusted_ids
from rimewatch.llm.simhash import drop_near_duplicates
from rimewatch.runtime import ScratchSpace, build_session, hadoop_path, materialize
from rimewatch.sources.tables import prepare_output_path, publish, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a Kneser-Ney model of the trusted documents."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights; a document sampled twice yields two rows."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    return encoded_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_distinct),
    ("simhash_near_dedup", keep_dissimilar),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for index, (_, stage) in enumerate(intermediate_stages):
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if index:
                scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


def run_resumably(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but write each stage to ``output/<name>`` and return the tables by name.

    An interrupted job resumes after its last completed stage. Input changes are not detected, so
    use a new ``output`` for different inputs. Existing outputs of the pending stages are moved
    aside first, so no stale downstream table remains when its upstream table is rebuilt.
    """

    def is_complete(name: str) -> bool:
        success_marker, fs = hadoop_path(spark, f"{output}/{name}/_SUCCESS")
        return fs.exists(success_marker)

    completed_names = takewhile(is_complete, dict(STAGES))
    tables = {name: spark.read.parquet(f"{output}/{name}") for name in completed_names}
    pending_stages = STAGES[len(tables) :]
    for name, _ in pending_stages:
        prepare_output_path(spark, output, name)
    *_, docs = read_table(spark, sf_dir, "documents"), *tables.values()
    for name, stage in pending_stages:
        docs = tables[name] = publish(stage(spark, docs, sf_dir), output, name)
    return tables


def main() -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where each stage's table goes; name it again to resume"
    )
    args = parser.parse_args()
    with build_session() as spark:
        for name, table in run_resumably(spark, args.tables, args.output).items():
            print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
