"""Run the full anomaly detection pipeline on the live feed."""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rimewatch.functions.values import flag, record
from rimewatch.models.forest import DETECTOR, SCORE, Forest
from rimewatch.operators.verdicts import (
    PREDICTED,
    REASONS,
    Rules,
    add_quality_flags,
    flag_columns,
    with_verdict,
)
from rimewatch.partitioning.blocks import Blocks
from rimewatch.runtime import run_concurrently
from rimewatch.schema import FEATURES, SENSOR_SERIES
from rimewatch.streaming.sequences import DriftAlerts


@dataclass(frozen=True)
class LiveDetection(DriftAlerts):
    """Apply the rules and isolation forest to each ``wanted`` reading and append to ``verdicts``.

    A verdict is written once late data can no longer change it, and is never updated. The drift
    thresholds, scaling and forest are loaded from ``model_folder``, where :meth:`fit` saves them.
    """

    OUTPUT: ClassVar[str] = "verdicts"

    _: KW_ONLY
    model_folder: str

    def fit(self, history: DataFrame) -> DataFrame:
        """Fit and save the forest and the drift thresholds, and return the thresholds."""
        tasks = [
            partial(super().fit, history),
            lambda: Forest.fit(history).save(self.model_folder),
        ]
        return run_concurrently(self.spark, tasks)[0]

    @property
    def thresholds_folder(self) -> str:
        return self.model_folder

    @property
    def columns(self) -> Sequence[str]:
        return FEATURES

    @property
    def reach(self) -> int:
        return max(self._rules.reach)

    @property
    def _rules(self) -> Rules:
        return Rules(drift=self.rule)

    @cached_property
    def _forest(self) -> Forest:
        return Forest.load(self.spark, self.model_folder)

    def examine(self, blocks: Blocks) -> tuple[Blocks, list[tuple[Column, Column]]]:
        rules = self._rules
        blocks, drift_checks = super().examine(add_quality_flags(blocks, rules))
        fields = {
            name: col(name)
            for name in (*flag_columns(rules.quality_detectors), *FEATURES)
        }
        for name, (condition, _) in zip(
            flag_columns(rules.drift_detectors), drift_checks
        ):
            fields[name] = flag(condition)
        return blocks, [
            (lit(True) if self.wanted is None else self.wanted, record(**fields))
        ]

    def report(self, findings: DataFrame) -> DataFrame:
        detectors = [*self._rules.detectors, DETECTOR]
        return with_verdict(self._forest.score(findings), detectors).select(
            *SENSOR_SERIES.identity, *flag_columns(detectors), SCORE, PREDICTED, REASONS
        )
