"""Stateless streaming jobs that process each row on arrival, regardless of lateness."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rimewatch.models.forest import FLAG, SCORE, Forest
from rimewatch.operators.limits import Limits, threshold_alerts
from rimewatch.schema import SENSOR_SERIES
from rimewatch.sources import uploads
from rimewatch.streaming.job import StreamJob


@dataclass(frozen=True)
class FileIngest(StreamJob):
    """Load uploads into the ``readings`` table. Invalid files and lines go to ``quarantine``."""

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        lines = uploads.validate_lines(feed, uploads.READING_FIELDS)
        return {"readings": lines.writeStream.foreachBatch(self._store)}

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        lines.persist()
        try:
            self.table("readings").write(
                uploads.get_accepted_rows(lines, also=["uploaded_at"]), batch_id
            )
            self.table("quarantine").write(uploads.get_rejected_lines(lines), batch_id)
        finally:
            lines.unpersist()

    def stored(self) -> DataFrame:
        return self.table("readings").read()


@dataclass(frozen=True)
class ThresholdAlerts(StreamJob):
    """Append every missing or out-of-range measurement to ``alerts``."""

    limits: Limits

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": self.append_to("alerts", threshold_alerts(feed, self.limits))}

    def stored(self) -> DataFrame:
        return self.appended("alerts")


@dataclass(frozen=True)
class ForestScoring(StreamJob):
    """Score readings matching ``wanted`` with a saved isolation forest and append to ``scores``."""

    model_folder: str
    wanted: Column | None = None

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        readings = feed if self.wanted is None else feed.filter(self.wanted)
        scored = Forest.load(self.spark, self.model_folder).score(readings)
        scores = scored.select(*SENSOR_SERIES.identity, SCORE, FLAG)
        return {"scores": self.append_to("scores", scores)}

    def stored(self) -> DataFrame:
        return self.appended("scores")
