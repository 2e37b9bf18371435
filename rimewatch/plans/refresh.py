"""Incrementally update a stored table of rule verdicts as readings arrive."""

from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    first,
    lag,
    lit,
    map_from_entries,
    struct,
    when,
)

from rimewatch.functions import clock
from rimewatch.functions.values import flag, record
from rimewatch.operators.verdicts import (
    PREDICTED,
    REASONS,
    Rules,
    add_window_features,
    flag_columns,
    rule_blocks,
    with_drift_flags,
    with_verdict,
)
from rimewatch.partitioning.heavy import find_heavy_groups
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.medians import median_table, windowed_median_mad
from rimewatch.partitioning.tasks import in_bounded_tasks
from rimewatch.runtime import ScratchSpace, checkpoint
from rimewatch.schema import SENSOR_SERIES
from rimewatch.sources.tables import BatchTable

_VERDICT_SCHEMA = (
    "reading_id bigint, sensor_id string, ts timestamp_ntz, load_date date, "
    f"{PREDICTED} int, {REASONS} string"
)
# Bounds of the sort key ``place``, a reading's timestamp in microseconds. Nulls sort last.
_FIRST, _LAST = -(2**63), 2**63 - 1
# Accounts for the thresholds struct when estimating the broadcast size of a per-sensor table.
_CELLS_PER_COLUMN = 4


class _Starts(NamedTuple):
    """A ``table`` of start positions (``since``) per affected sensor; ``sensors`` is its size."""

    table: DataFrame
    sensors: int

    @classmethod
    def of(cls, table: DataFrame, sensors: int) -> "_Starts":
        return cls(checkpoint(table, sensors), sensors)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        table = broadcast_if_small(self.table, self.sensors)
        return null_safe_join(rows, table, ["sensor_id"], how)

    def onward(self, rows: DataFrame) -> DataFrame:
        return self.attach(rows).filter("place >= since").drop("since")


@dataclass(frozen=True)
class VerdictStore:
    """Store readings and their verdicts, appending one numbered batch to each table per load.

    ``received`` holds one row per reading. ``evidence`` holds the flags and slopes that depend only
    on nearby rows; a load recomputes it from just before each sensor's earliest new row, and sorts
    only that range. ``sensors`` records that start position and the sensor's new drift thresholds.
    Computing the thresholds and re-evaluating older rows share one shuffle of the stored evidence.
    ``verdicts`` receives only new or changed verdicts; completing its batch commits the load.
    """

    spark: SparkSession
    folder: str
    rules: Rules = field(default_factory=Rules)

    def table(self, name: str) -> BatchTable:
        """Return one of the store's four tables by name."""
        return BatchTable(self.spark, f"{self.folder}/{name}")

    def done_loads(self) -> list[int]:
        """Return the batch numbers of the committed loads."""
        return self.table("verdicts").batches()

    def read(self) -> DataFrame:
        """Return the latest verdict for every reading received so far."""
        if not self.done_loads():
            return self.spark.createDataFrame([], _VERDICT_SCHEMA)
        return self.table("verdicts").current(SENSOR_SERIES.order)

    def catch_up(self, readings: DataFrame, through: date = date.max) -> DataFrame:
        """Ingest readings with new IDs, one load per arrival date, and return the latest verdicts.

        Late data is accepted for any date. Readings that arrived after ``through`` are skipped.
        """
        received = self.table("received")
        load = len(self.done_loads())
        if received.has(load):
            self._judge(load)
            load += 1

        arrival_date = col("received_at").cast("date")
        position = coalesce(clock.to_micros(col("ts")), lit(_LAST)).alias("place")
        new_rows = readings.filter(arrival_date <= through).select(
            *SENSOR_SERIES.identity,
            *self.rules.columns,
            position,
            arrival_date.alias("load_date"),
        )
        with ScratchSpace() as scratch:
            if load:
                new_rows = scratch.store(
                    new_rows.join(received.read(), "reading_id", "left_anti")
                )
            load_dates = sorted(
                day for (day,) in new_rows.select("load_date").distinct().collect()
            )
            for batch_id, day in enumerate(load_dates, start=load):
                received.write(new_rows.filter(col("load_date") == day), batch_id)
                self._judge(batch_id)
        return self.read()

    def _judge(self, load: int) -> None:
        """Compute and commit a load's verdicts. Safe to retry, as it reads only stored tables."""
        earliest = F.min("place").alias("since")
        starts = self.table("received").read([load]).groupBy("sensor_id").agg(earliest)
        rewrite_starts = self._one_window_back(_Starts.of(starts, starts.count()), load)
        context = self._one_window_back(rewrite_starts, load)
        self.table("evidence").write(
            self._evidence(rewrite_starts, context, load), load
        )

        with ScratchSpace() as scratch:
            parts = self._with_thresholds(rewrite_starts, load)
            changed_parts = (self._changed_verdicts(part, load) for part in parts)
            changes = scratch.store(reduce(DataFrame.union, changed_parts))
            # Every affected sensor has a new reading, so it always appears in the changes.
            sensors = changes.select("sensor_id", lit(load).alias("load"), "thresholds")
            self.table("sensors").write(rewrite_starts.attach(sensors.distinct()), load)
            self.table("verdicts").write(changes.drop("thresholds"), load)

    def _one_window_back(self, starts: _Starts, load: int) -> _Starts:
        """Move each sensor's ``since`` back by the largest row offset of any rule's window."""
        candidates = starts.table.select("sensor_id", lit(_FIRST).alias("reach"))
        if load:
            prior = starts.attach(self.table("evidence").read(range(load)))
            candidates = candidates.union(
                prior.filter("place < since").select("sensor_id", "reach")
            )
        new_starts = candidates.groupBy("sensor_id").agg(F.max("reach").alias("since"))
        return _Starts.of(new_starts, starts.sensors)

    def _evidence(
        self, rewrite_starts: _Starts, context: _Starts, load: int
    ) -> DataFrame:
        rules = self.rules
        readings = context.onward(self.table("received").read(range(load + 1)))
        blocks = add_window_features(rule_blocks(readings, SENSOR_SERIES, rules), rules)
        lookback_start = lag("place", max(rules.reach)).over(blocks.window)
        rows = blocks.with_columns(
            {"reach": lookback_start, "load": lit(load)}
        ).to_rows()
        features = (
            flag_columns(rules.quality_detectors + rules.spike_detectors)
            + rules.drift.slopes
        )
        output_cols = (
            *SENSOR_SERIES.identity,
            "load_date",
            "load",
            "place",
            "reach",
            *features,
        )
        return rewrite_starts.onward(rows).select(*output_cols)

    def _histories(self, rewrite_starts: _Starts, load: int) -> DataFrame:
        """Return one row per affected sensor, with its load history and ``earlier_thresholds``.

        ``until`` maps each load to the position from which its evidence was already superseded.
        ``rewritten_from`` is the position where the current load's evidence starts.
        """
        loads = rewrite_starts.table.withColumn("load", lit(load))
        if load:
            prior = rewrite_starts.attach(
                self.table("sensors").read(range(load)), "left_semi"
            )
            loads = loads.unionByName(prior, allowMissingColumns=True)
        else:
            fields = (
                f"{p}_{s} double"
                for p in ("median", "mad")
                for s in self.rules.drift.slopes
            )
            loads = loads.withColumn(
                "thresholds", lit(None).cast(f"struct<{', '.join(fields)}>")
            )
        sensor_window = Window.partitionBy("sensor_id").orderBy(desc("load"))
        all_loads = sensor_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        later_loads = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        valid_until = F.min(when(col("load") < load, col("since"))).over(later_loads)
        history_cols = {
            "until": map_from_entries(
                collect_list(struct("load", "until")).over(all_loads)
            ),
            "rewritten_from": col("since"),
            "earlier_thresholds": first("thresholds", ignorenulls=True).over(all_loads),
        }
        loads = loads.withColumn("until", valid_until).withColumns(history_cols)
        return loads.filter(col("load") == load).select("sensor_id", *history_cols)

    def _with_thresholds(self, rewrite_starts: _Starts, load: int) -> list[DataFrame]:
        """Return the affected sensors' previously valid evidence plus this load's, with thresholds.

        Each row has a ``replaced`` flag, set if this load supersedes it, and its sensor's
        ``thresholds`` and ``earlier_thresholds``. Any skewed sensors go in a second DataFrame.
        """
        keys = ["sensor_id"]
        position = col("place")
        slopes = self.rules.drift.slopes
        current_cols = [f"current_{s}" for s in slopes]
        valid_until = col("until")[col("load")]
        stats = {
            f"{p}_{s}": col(f"{p}_current_{s}")
            for p in ("median", "mad")
            for s in slopes
        }

        def apply_load_history(rows: DataFrame) -> DataFrame:
            is_replaced = (col("load") < load) & (position >= col("rewritten_from"))
            valid_slopes = {
                c: when(~is_replaced, col(s)) for c, s in zip(current_cols, slopes)
            }
            rows = rows.filter(valid_until.isNull() | (position < valid_until))
            return rows.withColumns({"replaced": is_replaced, **valid_slopes})

        def wrap_key(rows: DataFrame) -> DataFrame:
            """Use a struct as a null-safe join key, so the join and window share one shuffle."""
            return rows.withColumn("sensor", struct(*keys)).drop(*keys)

        sensor_ids = broadcast_if_small(
            rewrite_starts.table.select(*keys), rewrite_starts.sensors
        )
        all_evidence = self.table("evidence").read(range(load + 1))
        evidence = null_safe_join(all_evidence, sensor_ids, keys, "left_semi")
        skewed = find_heavy_groups(evidence, keys)
        histories = self._histories(rewrite_starts, load)
        unskewed = in_bounded_tasks(
            wrap_key(skewed.outside(evidence) if skewed else evidence), ["sensor"]
        )
        unskewed = apply_load_history(
            unskewed.join(wrap_key(histories).hint("shuffle_hash"), "sensor")
        )
        parts = [windowed_median_mad(unskewed, ["sensor"], current_cols)]
        if skewed:
            skewed_histories = checkpoint(skewed.inside(histories))
            skewed_histories = broadcast_if_small(
                skewed_histories, skewed.count * (load + _CELLS_PER_COLUMN)
            )
            rows = apply_load_history(
                null_safe_join(all_evidence, skewed_histories, keys, "inner")
            )
            medians = median_table(rows, keys, current_cols, mad_of=current_cols)
            medians = broadcast_if_small(medians, skewed.count)
            parts.append(wrap_key(null_safe_join(rows, medians, keys, "inner")))
        return [part.withColumn("thresholds", record(**stats)) for part in parts]

    def _changed_verdicts(self, evidence: DataFrame, load: int) -> DataFrame:
        """Evaluate each row with the old and new thresholds and return new or changed verdicts."""
        before = col("before")
        after = col("after")
        position = col("place")
        return (
            evidence.transform(self._with_verdict, "earlier_thresholds")
            .withColumn("before", when(col("load") < load, col(REASONS)))
            .transform(self._with_verdict, "thresholds")
            .withColumn("after", when(~col("replaced"), col(REASONS)))
            .filter(~before.eqNullSafe(after))
            .groupBy("sensor", "place", "reading_id", "load_date", "thresholds")
            .agg(F.max(before).alias("before"), F.max(after).alias("after"))
            .filter(~before.eqNullSafe(after))
            .select(
                "reading_id",
                "sensor.sensor_id",
                when(position < _LAST, clock.from_micros(position)).alias("ts"),
                "load_date",
                flag(after != "").alias(PREDICTED),
                after.alias(REASONS),
                "thresholds",
            )
        )

    def _with_verdict(self, rows: DataFrame, thresholds_col: str) -> DataFrame:
        field_names = rows.schema[thresholds_col].dataType.names
        rows = rows.withColumns(
            {name: col(thresholds_col)[name] for name in field_names}
        )
        return with_verdict(with_drift_flags(rows, self.rules), self.rules.detectors)
