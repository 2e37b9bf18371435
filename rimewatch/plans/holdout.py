"""Jobs that train on historical data and score the most recent days, as they would in production."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rimewatch.functions import clock
from rimewatch.models.forest import FLAG, SCORE, Forest
from rimewatch.models.triage import Triage, build_alarm_features, evaluate_triage
from rimewatch.operators.labels import LABEL_COL, get_first_labels
from rimewatch.operators.verdicts import Rules
from rimewatch.partitioning.joins import null_safe_join
from rimewatch.runtime import materialize, run_concurrently, ensure_parallelism
from rimewatch.schema import SENSOR_SERIES
from rimewatch.sources.tables import publish


def is_recent(readings: DataFrame, days: int = 2) -> Column:
    """Return a predicate for the readings' last ``days`` calendar days; null where ``ts`` is null."""
    last_day = readings.agg(F.max("ts").cast("date")).first()[0]
    if last_day is None:
        return lit(None).cast("boolean")
    return col("ts") >= clock.timestamp_ntz_lit(
        datetime.combine(last_day, time()) - timedelta(days - 1)
    )


def score_with_forest(readings: DataFrame, model_path: str) -> DataFrame:
    """Score readings with a saved forest, without refitting."""
    forest = Forest.load(readings.sparkSession, model_path)
    scored = forest.score(ensure_parallelism(readings, SENSOR_SERIES.order))
    return scored.select(*SENSOR_SERIES.identity, SCORE, FLAG)


def triage_recent_alarms(
    readings: DataFrame, labels: DataFrame, output: str, rules: Rules = Rules()
) -> DataFrame:
    """Score recent alarms with a model trained on earlier labeled alarms.

    Saves the model under ``output`` and publishes its holdout metrics as ``triage_quality``.
    """
    is_holdout = is_recent(readings)
    alarms = materialize(build_alarm_features(readings, rules=rules))

    def join_labels(rows: DataFrame, period_filter: Column) -> DataFrame:
        valid_labels = get_first_labels(labels.filter(period_filter)).filter(
            col(LABEL_COL).isin(0, 1)
        )
        return null_safe_join(
            rows.filter(period_filter), valid_labels, SENSOR_SERIES.instant, "inner"
        )

    model = Triage.fit(join_labels(alarms, ~is_holdout), rules)
    scored = model.rate(alarms.filter(is_holdout))
    writes = (
        lambda: model.save(readings.sparkSession, output),
        lambda: publish(
            evaluate_triage(join_labels(scored, is_holdout)), output, "triage_quality"
        ),
    )
    run_concurrently(readings.sparkSession, writes)
    return scored
