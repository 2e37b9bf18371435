"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from rimewatch.runtime import materialize
from rimewatch.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.test_chunk_dedup import brute_force_dedup
from tests.llm.test_simhash import by_all_pairs


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    sample_df = read_table(spark, medium_dir, "documents")
    # Add synthetic near-duplicates.
    edits = {"doc_id": -1 - col("doc_id"), "text": concat("text", lit(" too"))}
    tables = [sample_df.union(sample_df.filter("n_chars > 8000").withColumns(edits))]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], medium_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduped, near_deduped, mixed = (
        table.collect() for table in tables[:-1]
    )
    assert set(raw) > set(filtered) > set(deduped) > set(near_deduped) > set(mixed)

    quality_by_id = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    before, after = (
        Counter(quality_by_id.get(row.doc_id) for row in rows)
        for rows in (raw, filtered)
    )
    assert after[1] > 0.95 * before[1] and after[0] < 0.2 * before[0]
    for rows, expected in (deduped, brute_force_dedup(filtered)), (
        near_deduped,
        by_all_pairs(deduped),
    ):
        assert sorted(row.doc_id for row in rows) == [
            row[0] for row in expected if row[3]
        ]
    input_words, mixed_words = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert (
        mixed_words == pytest.approx(1.5 * input_words, 0.01)
        and max(Counter(mixed).values()) == 2
    )

    encoded = tables[-1].filter("lossless").select("doc_id").collect()
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = pa.table({"doc_id": [1, 5, 6, 8, None], "quality": [1, None, 1, 1, 1]})
    pq.write_table(labels[: len(rows)], tmp_path / "labels.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).drop("piece_ids").collect()
    assert bool(encoded) == bool(rows) and all(
        row.lossless and row.n_pieces for row in encoded
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    calls, failing_divisors = [], {3}

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            calls.append(divisor)
            if divisor in failing_divisors:
                raise InterruptedError
            return docs.filter(col("doc_id") % divisor != 0)

        return f"without_{divisor}", stage

    def run_and_collect_ids():
        tables = corpus_pipeline.run_resumably(spark, small_dir, str(tmp_path))
        return sorted(row.doc_id for row in tables["without_5"].collect())

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_filter_stage, (2, 3, 5))])
    ids = read_rows(small_dir, "documents", "doc_id")
    expected = sorted(n for (n,) in ids if n % 2 and n % 3 and n % 5)
    with pytest.raises(InterruptedError):
        run_and_collect_ids()
    failing_divisors.clear()
    assert run_and_collect_ids() == run_and_collect_ids() == expected and calls == [
        2,
        3,
        3,
        5,
    ]

    # Rebuilding the first table invalidates downstream tables, even if the run is interrupted again.
    (tmp_path / "without_2" / "_SUCCESS").unlink()
    calls.clear()
    failing_divisors.add(3)
    with pytest.raises(InterruptedError):
        run_and_collect_ids()
    failing_divisors.clear()
    assert run_and_collect_ids() == expected and calls == [2, 3, 3, 5]
