"""Stateful alerts that compare each sensor's readings with its previous readings.

Structured Streaming does not support row-based windows, and a per-sensor state function would put
all rows of a skewed sensor into one task. Instead, each micro-batch runs the batch operators on
the new rows plus a small tail of earlier rows stored as state. A batch reads the previous batch's
tail and writes its own, so it is safe to replay after a restart.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rimewatch.functions import clock
from rimewatch.functions.values import any_of, exceeds, nullify_non_finite, record
from rimewatch.operators.drift import DriftRule, add_slopes, drift_thresholds
from rimewatch.operators.long_windows import add_final_zscores
from rimewatch.operators.robust import robust_z
from rimewatch.operators.rolling import (
    SPIKE_RULE,
    FlatlineRule,
    ZScoreRule,
    is_flatline,
    is_spike,
)
from rimewatch.partitioning.blocks import Blocks, split_into_blocks
from rimewatch.partitioning.heavy import GROUP_SIZE
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.runtime import ScratchSpace
from rimewatch.schema import CHANNELS, SENSOR_SERIES, TEMPERATURE
from rimewatch.sources.tables import BatchTable, publish
from rimewatch.streaming.job import ARRIVAL, EventTimeJob, StreamJob


def _union_previous_tail(
    df: DataFrame, tail_table: BatchTable, batch_id: int
) -> DataFrame:
    """Union ``df`` with the tail saved by the previous batch, if any."""
    return df.unionByName(tail_table.read([batch_id - 1])) if batch_id else df


def _max_timestamp_literal(df: DataFrame, column: str) -> Column:
    """Return the maximum timestamp in a column as a literal."""
    micros = df.agg(clock.to_micros(F.max(column))).first()[0]
    return clock.from_micros(lit(micros).cast("long"))


@dataclass(frozen=True)
class RowWindowAlerts(EventTimeJob):
    """Run detectors over trailing row windows and append their findings to ``alerts``.

    A reading is finalized once the watermark (the latest arrival time minus ``lateness``) passes
    it, as no earlier reading can then be accepted. The tail holds the pending rows and their
    lookback window.
    """

    OUTPUT: ClassVar[str] = "alerts"

    @property
    @abstractmethod
    def columns(self) -> Sequence[str]:
        """The measurement columns that the detectors read."""

    @property
    @abstractmethod
    def reach(self) -> int:
        """The number of preceding rows that the detectors need."""

    @abstractmethod
    def examine(self, blocks: Blocks) -> tuple[Blocks, list[tuple[Column, Column]]]:
        """Return the scored blocks and a (condition, alert struct) pair for each detector."""

    def report(self, findings: DataFrame) -> DataFrame:
        """Build output rows from findings, which hold a reading's key columns and alert fields."""
        return findings

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        readings = nullify_non_finite(
            feed.filter(self.is_on_time()), self.columns
        ).select(
            *SENSOR_SERIES.identity, ARRIVAL, *self.columns, lit(False).alias("judged")
        )
        writer = readings.writeStream.foreachBatch(self._advance)
        return super().writers(feed) | {self.OUTPUT: writer}

    def has_begun(self) -> bool:
        """Check whether any batch has been processed."""
        return self.table(self.OUTPUT).has(0)

    def stored(self) -> DataFrame:
        return self.table(self.OUTPUT).read()

    def pending(self) -> DataFrame:
        tail_table = self.table("tail")
        return self._alerts(
            self._with_findings(
                self._blocks(tail_table.read(tail_table.batches()[-1:]))
            )
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        tail_table = self.table("tail")
        df = _union_previous_tail(batch_df, tail_table, batch_id)
        # Every scan of a micro-batch decodes all its columns, so compute all stats in one pass.
        agg_exprs = count("*").alias(GROUP_SIZE), F.max(ARRIVAL).alias(ARRIVAL)
        with ScratchSpace() as scratch:
            stats = scratch.store(df.groupBy(*SENSOR_SERIES.keys).agg(*agg_exprs))
            watermark = _max_timestamp_literal(stats, ARRIVAL) - clock.interval_lit(
                self.lateness
            )
            blocks = self._blocks(df, stats.drop(ARRIVAL))
        is_expired = lead("ts", self.reach).over(blocks.window) < watermark
        blocks = blocks.with_columns({"_in_tail": ~is_expired.eqNullSafe(True)})
        retained = self._with_findings(blocks).filter("_in_tail OR _fired").persist()
        try:
            is_final = col("ts") < watermark
            self.table(self.OUTPUT).write(
                self._alerts(retained.filter(is_final)), batch_id
            )
            tail = retained.filter("_in_tail").withColumn(
                "judged", col("judged") | is_final
            )
            tail_table.write(tail.select(*batch_df.columns), batch_id)
        finally:
            retained.unpersist()

    def _blocks(self, df: DataFrame, group_sizes: DataFrame | None = None) -> Blocks:
        return split_into_blocks(df, SENSOR_SERIES, self.reach, self.reach, group_sizes)

    def _with_findings(self, blocks: Blocks) -> DataFrame:
        """Add ``_fired`` and, where it is true, ``_findings``: each detector's alert or null."""
        blocks, detectors = self.examine(blocks)
        fired = ~col("judged") & any_of(condition for condition, _ in detectors)
        findings = array(*(when(condition, alert) for condition, alert in detectors))
        return blocks.to_rows().withColumns(
            {"_fired": fired, "_findings": when(fired, findings)}
        )

    def _alerts(self, df: DataFrame) -> DataFrame:
        key_columns = SENSOR_SERIES.identity
        alerts = df.filter("_fired").select(
            *key_columns, explode("_findings").alias("_alert")
        )
        return self.report(
            alerts.filter(isnotnull("_alert")).select(*key_columns, "_alert.*")
        )


@dataclass(frozen=True)
class FlatlineSpikeAlerts(RowWindowAlerts):
    """Alert on a stuck temperature probe and on sudden spikes in any channel."""

    spike: ZScoreRule = SPIKE_RULE
    flatline: FlatlineRule = FlatlineRule()

    def __post_init__(self) -> None:
        if self.spike.frame != "preceding":
            raise ValueError(
                "live alerts cannot wait for the later rows of a centered window"
            )

    @property
    def columns(self) -> Sequence[str]:
        return CHANNELS

    @property
    def reach(self) -> int:
        return max(self.spike.window, self.flatline.window - 1)

    def examine(self, blocks: Blocks) -> tuple[Blocks, list[tuple[Column, Column]]]:
        blocks = blocks.with_columns(
            {"_stuck": is_flatline(blocks, TEMPERATURE, self.flatline)}
        )
        checks = {
            "temperature_flatline": col("_stuck"),
            **{f"{c}_zscore": is_spike(c, self.spike.threshold) for c in CHANNELS},
        }
        detectors = [
            (check, record(detector=lit(name))) for name, check in checks.items()
        ]
        return add_final_zscores(blocks, CHANNELS, self.spike), detectors


@dataclass(frozen=True)
class DriftAlerts(RowWindowAlerts):
    """Alert on ``wanted`` readings whose slopes fall outside the thresholds from :meth:`fit`."""

    wanted: Column | None = None
    rule: DriftRule = field(default_factory=DriftRule)

    def fit(self, history: DataFrame) -> DataFrame:
        """Fit on the on-time readings in ``history`` and write the ``thresholds`` table."""
        thresholds = drift_thresholds(history.filter(self.is_on_time()), rule=self.rule)
        by_sensor = thresholds.groupBy("sensor_id").pivot(
            "channel", list(self.rule.channels)
        )
        fitted = by_sensor.agg(
            F.max("median_slope").alias("median"), F.max("mad").alias("mad")
        )
        return publish(fitted, self.thresholds_folder, "thresholds")

    @property
    def thresholds_folder(self) -> str:
        """The directory that contains the ``thresholds`` table."""
        return self.folder

    @cached_property
    def _thresholds(self) -> DataFrame:
        return broadcast_if_small(
            self.spark.read.parquet(f"{self.thresholds_folder}/thresholds")
        )

    @property
    def columns(self) -> Sequence[str]:
        return list(self.rule.channels)

    @property
    def reach(self) -> int:
        return self.rule.window - 1

    def examine(self, blocks: Blocks) -> tuple[Blocks, list[tuple[Column, Column]]]:
        df = null_safe_join(
            add_slopes(blocks, self.rule).rows, self._thresholds, ["sensor_id"], "left"
        )

        def build_detector(channel: str) -> tuple[Column, Column]:
            slope = col(self.rule.slope(channel))
            score = robust_z(slope, col(f"{channel}_median"), col(f"{channel}_mad"))
            is_drifting = exceeds(F.abs(score), self.rule.threshold)
            alert = record(channel=lit(channel), slope=slope, robust_z=score)
            return (
                is_drifting if self.wanted is None else is_drifting & self.wanted
            ), alert

        return blocks.with_rows(df), list(map(build_detector, self.rule.channels))


@dataclass(frozen=True)
class SilenceAlerts(StreamJob):
    """Upsert into ``alerts`` when a sensor is idle for over ``patience``, and when it resumes."""

    patience: timedelta = clock.HOUR

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "alerts": feed.select("sensor_id", ARRIVAL).writeStream.foreachBatch(
                self._advance
            )
        }

    def stored(self) -> DataFrame:
        return self.table("alerts").current(["sensor_id", "last_heard_at"])

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        # No gap within a bucket can exceed the timeout, so only its first and last arrivals matter.
        buckets = batch_df.groupBy(
            "sensor_id", clock.slot_number(col(ARRIVAL), self.patience)
        )
        spans = buckets.agg(
            F.min(ARRIVAL).alias("since"), F.max(ARRIVAL).alias("last_heard_at")
        )
        spans = spans.select(
            "sensor_id", "since", "last_heard_at", lit(False).alias("alerted")
        )
        tail_table = self.table("tail")
        window = Window.partitionBy("sensor_id").orderBy("since", "last_heard_at")
        all_spans = _union_previous_tail(spans, tail_table, batch_id)
        all_spans = all_spans.withColumn(
            "resumed_at", lead("since").over(window)
        ).persist()
        try:
            gap_end = coalesce(
                "resumed_at", _max_timestamp_literal(all_spans, "last_heard_at")
            )
            timed_out = gap_end > col("last_heard_at") + clock.interval_lit(
                self.patience
            )
            updates = all_spans.filter(
                timed_out & (isnotnull("resumed_at") | ~col("alerted"))
            )
            self.table("alerts").write(updates.drop("since", "alerted"), batch_id)
            tail = all_spans.filter(isnull("resumed_at")).withColumn(
                "alerted", timed_out
            )
            tail_table.write(tail.drop("resumed_at"), batch_id)
        finally:
            all_spans.unpersist()
