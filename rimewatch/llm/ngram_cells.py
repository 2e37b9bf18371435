"""Count the local n-grams of a Kneser-Ney model per cell and sum their weights per document.

Nearly all local n-grams occur once, so a count table would be several times larger than the text
and is never materialized. Instead, a cell's training windows are co-partitioned with its query
windows and counted in the same task. Cells are processed in *waves* to limit shuffle data on disk.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rimewatch.functions.arrays import to_list_array
from rimewatch.llm.documents import DOC_KEY_COLS, VARIANT_COL, with_doc_key
from rimewatch.llm.ngram_windows import (
    EMPTY_CONTEXT_KEY,
    PACKED_SCHEMA,
    WindowLayout,
    hash_ngrams,
    build_windows,
)
from rimewatch.llm.words import owners, row_slices

# Cells with more query tokens than this are salted and replicated across several tasks.
_ASKED_TOKENS_PER_TASK = 5_000_000
# Shuffle budget of a wave per corpus token, which is roughly the corpus's compressed size.
_WAVE_BYTES_PER_TOKEN = 4.5
_MIN_WAVE_BYTES = 64 * 2**20
# Shuffle cost of sending a document key to a cell and returning it with its partial sum.
_BYTES_PER_LOOKUP = 36
# Number of partial sums aggregated per task, and number of batches aggregated at a time.
_LOOKUPS_PER_BUCKET = 500_000
_BATCHES_PER_AGGREGATION = 16

# Row types in the order a task receives them: training windows, shared n-grams, query windows.
_TRAINING, _SHARED, _ASKED = range(3)
_DOC_KEYS_SCHEMA = f"doc_id array<long>, {VARIANT_COL} array<long>"
_QUERY_DOCS_SCHEMA = f"{_DOC_KEYS_SCHEMA}, sizes array<int>"
_NGRAM_COUNT_COLS = (
    "n",
    "key",
    "context",
    "lower",
    "count",
    "extended",
    "adjusted",
    "grams",
)


class _NgramCounts(NamedTuple):
    """Counts for a cell's distinct n-grams of one order.

    ``lower`` is the index, in the next lower order, of the n-gram without its first word.
    ``extended`` is the continuation count: the number of local n-grams of the next higher order
    whose ``lower`` points to this one.
    """

    key: np.ndarray
    context: np.ndarray
    shared: np.ndarray
    local: np.ndarray
    lower: np.ndarray
    uses: np.ndarray
    extended: np.ndarray

    def adjusted(self) -> np.ndarray:
        """Return the adjusted counts of the local n-grams."""
        return np.where(self.extended > 0, self.extended, self.uses)[self.local]


@dataclass(frozen=True)
class NgramCells:
    """Training rows (``text`` and a ``lot`` hash) and their broadcast :class:`WindowLayout`."""

    texts: DataFrame
    layout: Broadcast

    def census(self) -> DataFrame:
        """Compute partial counts for the global model statistics, by ``cell`` and order ``n``.

        Rows with a ``key`` are shared n-grams, with their ``context``, ``lower``, ``count`` and
        ``extended``. In the other rows, ``grams`` is the number of local n-grams with each
        ``adjusted`` count from 1 to 4.
        """
        layout_bc = self.layout

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (training_batches := list(batches)):
                return
            cell = training_batches[0]["cell"][0].as_py()
            lower_keys = np.array([EMPTY_CONTEXT_KEY])
            for n, ngrams in enumerate(
                _count(training_batches, layout_bc.value), start=1
            ):
                shared = _NgramCounts(*(column[ngrams.shared] for column in ngrams))
                yield _build_count_batch(
                    cell,
                    n=np.full(len(shared.key), n),
                    key=shared.key,
                    context=shared.context,
                    lower=lower_keys[shared.lower],
                    count=shared.uses,
                    extended=shared.extended,
                )
                count_of_counts = np.bincount(ngrams.adjusted(), minlength=5)[1:5]
                yield _build_count_batch(
                    cell,
                    n=np.full(4, n),
                    adjusted=np.arange(1, 5),
                    grams=count_of_counts,
                )
                lower_keys = ngrams.key

        n_cells = layout_bc.value.cells
        training_df = self._training(
            np.ones(n_cells, bool), with_shared=True
        ).repartitionById(n_cells, "cell")
        return training_df.mapInArrow(
            count_partition,
            ", ".join(f"{name} long" for name in ("cell", *_NGRAM_COUNT_COLS)),
        )

    def waves(
        self,
        docs_df: DataFrame,
        lengths_df: DataFrame,
        shared_df: DataFrame,
        discounts: Sequence[Sequence[float]],
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame of ``DOC_KEY_COLS`` and partial ``weight`` sums per wave.

        The partial sums add up to the local weight of each document in ``docs_df``. ``lengths_df``
        holds the documents' ``n_tokens`` and ``repeats``. ``shared_df`` holds the ``probability``
        of each ``key`` that the local n-grams of a ``cell`` back off to.
        """
        layout = self.layout.value
        repeats = col("repeats")
        lookups_per_doc = least("n_tokens", lit(layout.cells))
        totals_df = lengths_df.agg(
            F.sum(col("n_tokens") * repeats), F.sum(lookups_per_doc * repeats)
        )
        n_tokens, n_lookups = (total or 1 for total in totals_df.first())
        n_salts = math.ceil(n_tokens / layout.cells / _ASKED_TOKENS_PER_TASK)
        total_window_bytes = (
            n_tokens + n_salts * layout.n_tokens
        ) * layout.window_bytes
        max_wave_bytes = max(n_tokens * _WAVE_BYTES_PER_TOKEN, _MIN_WAVE_BYTES)
        n_tasks = layout.cells * n_salts
        tasks_per_wave = math.ceil(
            n_tasks
            / math.ceil(
                (total_window_bytes + n_lookups * _BYTES_PER_LOOKUP) / max_wave_bytes
            )
        )
        n_buckets = math.ceil(
            n_lookups * tasks_per_wave / n_tasks / _LOOKUPS_PER_BUCKET
        )
        for first_task in range(0, n_tasks, tasks_per_wave):
            task_ids = range(n_tasks)[first_task : first_task + tasks_per_wave]
            yield self._wave(
                docs_df, shared_df, discounts, task_ids, n_salts, n_buckets
            )

    def _wave(
        self,
        docs_df: DataFrame,
        shared_df: DataFrame,
        discounts: Sequence[Sequence[float]],
        task_ids: range,
        n_salts: int,
        n_buckets: int,
    ) -> DataFrame:
        """Compute partial sums for ``task_ids`` and aggregate them in ``n_buckets`` partitions.

        Each cell maps to ``n_salts`` consecutive task ids.
        """
        layout_bc = self.layout

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            layout = layout_bc.value
            training_batches = []
            shared_pdfs = []
            weights = None
            for batch in batches:
                shared_start, query_start = (
                    batch["kind"].to_numpy().searchsorted([_SHARED, _ASKED])
                )
                if weights is None:
                    training_batches.append(batch[:shared_start])
                    shared_pdfs.append(
                        batch[shared_start:query_start]
                        .select(["key", "probability"])
                        .to_pandas()
                    )
                if query_start < len(batch):
                    if weights is None:
                        shared_probs = pd.concat(shared_pdfs).set_index("key")[
                            "probability"
                        ]
                        weights = list(
                            _iter_log_weights(
                                _count(training_batches, layout),
                                shared_probs,
                                discounts,
                            )
                        )
                        training_batches = shared_pdfs = shared_probs = None
                    yield _pack_by_bucket(
                        _sum_document_weights(batch[query_start:], layout, weights),
                        n_buckets,
                    )

        cell_mask = np.isin(
            np.arange(layout_bc.value.cells), np.array(task_ids) // n_salts
        )
        training_df = self._training(cell_mask, with_shared=False).withColumn(
            "kind", lit(_TRAINING)
        )
        first_task = col("cell") * n_salts
        # Use empty arrays: Spark takes quadratic time to convert a run of null arrays to Arrow.
        empty_query_cols = dict.fromkeys(
            (*DOC_KEY_COLS, "sizes"), array().cast("array<int>")
        )
        task_input_df = (
            training_df.unionByName(shared_df.withColumn("kind", lit(_SHARED)), True)
            .withColumn(
                "task", explode(sequence(first_task, first_task + (n_salts - 1)))
            )
            .where(col("task").between(task_ids[0], task_ids[-1]))
            .drop("cell")
            .withColumns(empty_query_cols)
            .unionByName(
                self._asked(docs_df, task_ids, n_salts).withColumn("kind", lit(_ASKED)),
                True,
            )
            .withColumn("task", (col("task") - task_ids[0]).cast("int"))
            .repartitionById(len(task_ids), "task")
            .sortWithinPartitions("kind")
            .drop("task")
        )
        sums_df = task_input_df.mapInArrow(
            score_partition, f"bucket int, {_DOC_KEYS_SCHEMA}, weight array<double>"
        )
        sums_df = sums_df.repartitionById(n_buckets, "bucket")
        return sums_df.mapInArrow(
            _merge_partial_sums, f"doc_id long, {VARIANT_COL} long, weight double"
        )

    def _training(self, wanted: np.ndarray, with_shared: bool) -> DataFrame:
        """Return the packed training windows of the cells selected by the ``wanted`` mask.

        If ``with_shared`` is set, include windows that have only shared n-grams.
        """
        layout_bc = self.layout

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            layout = layout_bc.value
            for batch in row_slices(batches):
                windows, doc_idx = build_windows(batch["text"], layout.order)
                cell = layout.cells_of(windows)
                if with_shared:
                    # Any cell can count these, but the choice must be deterministic across retries.
                    unassigned_idx = np.flatnonzero(cell < 0)
                    token_positions = unassigned_idx - doc_idx.searchsorted(
                        doc_idx[unassigned_idx]
                    )
                    cell[unassigned_idx] = (
                        batch["lot"].to_numpy()[doc_idx[unassigned_idx]]
                        + token_positions
                    ) % layout.cells
                selected_idx, cell_ids, sizes = _sort_indices_by_group(
                    cell, (cell >= 0) & wanted[cell]
                )
                packed = layout.pack(windows.take(selected_idx, axis=1), sizes)
                yield pa.record_batch({"cell": cell_ids, **packed})

        return self.texts.mapInArrow(assign_cells, f"cell int, {PACKED_SCHEMA}")

    def _asked(self, docs_df: DataFrame, task_ids: range, n_salts: int) -> DataFrame:
        """Return the packed query windows for ``task_ids``, with their source document keys."""
        layout_bc = self.layout

        def assign_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            layout = layout_bc.value
            for batch in row_slices(batches):
                windows, doc_idx = build_windows(batch["text"], layout.order)
                task = (
                    layout.cells_of(windows) * n_salts
                    + batch["salt"].to_numpy()[doc_idx]
                )
                selected_idx, batch_task_ids, sizes = _sort_indices_by_group(
                    task, (task >= task_ids.start) & (task < task_ids.stop)
                )
                lookup_keys = (
                    owners(sizes) * np.int64(len(batch)) + doc_idx[selected_idx]
                )
                unique_keys, window_counts = np.unique(lookup_keys, return_counts=True)
                task_idx, query_doc_idx = np.divmod(unique_keys, len(batch))
                query_cols = {
                    name: batch[name].take(query_doc_idx) for name in DOC_KEY_COLS
                }
                query_cols["sizes"] = window_counts.astype(np.int32)
                list_cols = {
                    name: to_list_array(values, np.bincount(task_idx))
                    for name, values in query_cols.items()
                }
                packed = layout.pack(windows.take(selected_idx, axis=1), sizes)
                yield pa.record_batch({"task": batch_task_ids, **packed, **list_cols})

        salted_df = with_doc_key(docs_df).withColumn(
            "salt", pmod(xxhash64(*DOC_KEY_COLS), n_salts)
        )
        return salted_df.mapInArrow(
            assign_tasks, f"task int, {PACKED_SCHEMA}, {_QUERY_DOCS_SCHEMA}"
        )


def _sort_indices_by_group(
    group_ids: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices selected by ``wanted`` in group order, the group ids and their sizes."""
    indices = np.flatnonzero(wanted)
    codes, groups = pd.factorize(group_ids[indices])
    sort_order = codes.astype(np.min_scalar_type(len(groups))).argsort(kind="stable")
    return indices[sort_order], groups.astype(np.int32), np.bincount(codes)


def _build_count_batch(cell: int, **columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["n"]), pa.int64())
    count_cols = {name: columns.get(name, nulls) for name in _NGRAM_COUNT_COLS}
    return pa.record_batch({"cell": np.full(len(nulls), cell), **count_cols})


def _count(
    training_batches: Sequence[pa.RecordBatch], layout: WindowLayout
) -> list[_NgramCounts]:
    windows = np.hstack([layout.unpack(batch) for batch in training_batches])
    counts_by_order, lower_codes = [], np.zeros(windows.shape[1], np.intp)
    for ngrams in layout.grams(windows):
        codes, keys = pd.factorize(ngrams.key)
        representative_idx = np.empty(len(keys), np.intp)
        representative_idx[codes] = np.arange(len(codes))
        columns = (column[representative_idx] for column in (*ngrams, lower_codes))
        counts = _NgramCounts(
            *columns, np.bincount(codes), np.zeros(len(keys), np.int64)
        )
        if counts_by_order:
            np.add.at(counts_by_order[-1].extended, counts.lower[counts.local], 1)
        counts_by_order.append(counts)
        lower_codes = codes
    return counts_by_order


def _iter_log_weights(
    counts_by_order: Sequence[_NgramCounts],
    shared_probs: pd.Series,
    discounts: Sequence[Sequence[float]],
) -> Iterator[tuple[pd.Series, pd.Series]]:
    """Yield the log10 context backoff weights and log10 n-gram gains for each order from 2 up."""
    lower_probs = shared_probs.reindex(counts_by_order[0].key).to_numpy()
    for ngrams, order_discounts in zip(counts_by_order[1:], discounts[1:]):
        adjusted = ngrams.adjusted()
        discount = np.array(order_discounts)[np.minimum(adjusted, 3) - 1]
        context_codes, context_keys = pd.factorize(ngrams.context[ngrams.local])
        context_totals = np.bincount(context_codes, adjusted)
        backoff = np.bincount(context_codes, discount) / context_totals
        discounted_probs = (adjusted - discount) / context_totals[context_codes]
        backoff_probs = backoff[context_codes] * lower_probs[ngrams.lower[ngrams.local]]
        gains = pd.Series(
            np.log10(1 + discounted_probs / backoff_probs), ngrams.key[ngrams.local]
        )
        yield pd.Series(np.log10(backoff), context_keys), gains
        lower_probs = np.zeros(len(ngrams.key))
        lower_probs[ngrams.shared] = shared_probs.reindex(
            ngrams.key[ngrams.shared]
        ).to_numpy()
        lower_probs[ngrams.local] = discounted_probs + backoff_probs


def _sum_document_weights(
    query_batch: pa.RecordBatch,
    layout: WindowLayout,
    weights: Sequence[tuple[pd.Series, pd.Series]],
) -> pa.RecordBatch:
    """Sum the weights per query document. An n-gram can only match if its context matches."""
    windows = layout.unpack(query_batch)
    sizes = query_batch["sizes"].flatten().to_numpy()
    doc_idx = owners(sizes)
    sums = np.zeros(len(sizes))
    for n, (backoffs, gains) in enumerate(weights, start=2):
        keys, contexts = hash_ngrams(windows, n)
        context_idx = backoffs.index.get_indexer(contexts)
        matched_idx = np.flatnonzero(context_idx >= 0)
        ngram_idx = gains.index.get_indexer(keys[matched_idx])
        gain = np.where(ngram_idx >= 0, gains.to_numpy()[ngram_idx], 0)
        sums += np.bincount(
            doc_idx[matched_idx],
            backoffs.to_numpy()[context_idx[matched_idx]] + gain,
            len(sums),
        )
    return pa.record_batch(
        {name: query_batch[name].flatten() for name in DOC_KEY_COLS} | {"weight": sums}
    )


def _pack_by_bucket(sums: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Pack sums into one row of arrays per document bucket, as there can be up to one per token."""
    bucket = (
        sums["doc_id"].fill_null(0).to_numpy() + sums[VARIANT_COL].to_numpy()
    ) % n_buckets
    selected_idx, bucket_ids, sizes = _sort_indices_by_group(
        bucket, sums["weight"].to_numpy() != 0
    )
    list_cols = {
        name: to_list_array(sums[name].take(selected_idx), sizes)
        for name in sums.column_names
    }
    return pa.record_batch({"bucket": bucket_ids, **list_cols})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*DOC_KEY_COLS, "weight"]
    flat_batches = (
        pa.record_batch([batch[name].flatten() for name in names], names)
        for batch in batches
    )
    for chunk in batched(flat_batches, _BATCHES_PER_AGGREGATION):
        grouped = pa.Table.from_batches(chunk).group_by(
            list(DOC_KEY_COLS), use_threads=False
        )
        sums = grouped.aggregate([("weight", "sum")]).rename_columns(
            {"weight_sum": "weight"}
        )
        yield from sums.select(names).to_batches()
