"""Train a classifier on reviewed alarms to predict whether a new alarm is a real fault."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    transform,
    when,
)

from rimewatch.models.scaling import Scaling
from rimewatch.operators.labels import LABEL_COL
from rimewatch.operators.verdicts import (
    REASONS,
    Rules,
    add_rule_flags,
    flag_columns,
    filter_positives,
    rule_blocks,
    with_verdict,
)
from rimewatch.runtime import materialize
from rimewatch.schema import FEATURES, SENSOR_SERIES, SeriesSpec
from rimewatch.sources.tables import prepare_output_path

PROBABILITY_COL = "fault_probability"

# Scores are log-scaled and capped because they can reach billions on a constant series.
_MAX_EVIDENCE = 5.0
_EXAMPLES_PER_TASK = 50_000


def build_alarm_features(
    readings: DataFrame, spec: SeriesSpec = SENSOR_SERIES, rules: Rules = Rules()
) -> DataFrame:
    """Return rule-flagged readings with a ``features`` array derived only from the readings.

    Features encode which rules fired and the positive and negative deviation of each trend and
    level. Direction matters: falling pressure indicates a leak, rising pressure the recovery.
    """
    scaling = Scaling.fit(readings, spec.keys)
    flagged = add_rule_flags(rule_blocks(readings, spec, rules), rules).to_rows()
    alarms = scaling.standardize(
        filter_positives(with_verdict(flagged, rules.detectors))
    )
    scores = array(*rules.drift.scores, *scaling.columns)
    features = concat(
        array(*flag_columns(rules.detectors)),
        transform(scores, _evidence),
        transform(scores, lambda score: _evidence(-score)),
    )
    return alarms.select(*spec.identity, REASONS, features.alias("features"))


def _evidence(score: Column) -> Column:
    return least(log1p(greatest(score, lit(0.0))), lit(_MAX_EVIDENCE))


def _feature_count(rules: Rules) -> int:
    return len(rules.detectors) + 2 * (len(rules.drift.scores) + len(FEATURES))


@dataclass(frozen=True)
class Triage:
    """Alarm classifier using logistic regression, which is independent of input partitioning."""

    model: LogisticRegressionModel

    @classmethod
    def fit(cls, reviewed: DataFrame, rules: Rules = Rules()) -> "Triage":
        """Train on alarms with features built using ``rules`` and a 0/1 ``is_anomaly`` label.

        One all-zero example per class acts as a prior, so a small training set gives conservative
        probabilities and an empty one gives 0.5.
        """
        n_features = _feature_count(rules)
        prior = reviewed.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), n_features).alias("features"),
            col("id").alias(LABEL_COL),
        )
        # Each iteration scans every partition, so coalesce small training sets.
        train_df = materialize(
            reviewed.select("features", LABEL_COL).unionByName(prior)
        )
        train_df = train_df.coalesce(math.ceil(train_df.count() / _EXAMPLES_PER_TASK))
        estimator = LogisticRegression(labelCol=LABEL_COL, regParam=0.003, maxIter=30)
        return cls(
            estimator.fit(train_df.withColumn("features", array_to_vector("features")))
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model under ``directory``."""
        self.model.save(prepare_output_path(spark, directory, "triage_model"))

    @classmethod
    def load(cls, directory: str) -> "Triage":
        """Load a model written by :meth:`save`."""
        return cls(LogisticRegressionModel.load(f"{directory}/triage_model"))

    def rate(self, alarms: DataFrame) -> DataFrame:
        """Score each alarm, replacing ``features`` with ``fault_probability``."""
        scored = self.model.transform(
            alarms.withColumn("features", array_to_vector("features"))
        )
        probability = F.round(vector_to_array("probability")[1], 6)
        return scored.select(
            *alarms.drop("features").columns, probability.alias(PROBABILITY_COL)
        )


def evaluate_triage(reviewed: DataFrame) -> DataFrame:
    """Evaluate scored, reviewed alarms in one row: class counts, ROC AUC, Brier score, accuracy."""
    probability = col(PROBABILITY_COL)
    actual = col(LABEL_COL)
    reviewed = materialize(reviewed.select(probability, actual))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=PROBABILITY_COL, labelCol=LABEL_COL, numBins=0
    )
    n_faults = count_if(actual == 1)
    n_false_alarms = count_if(actual == 0)
    auc = when(least(n_faults, n_false_alarms) > 0, evaluator.evaluate(reviewed))
    return reviewed.agg(
        n_faults.alias("n_faults"),
        n_false_alarms.alias("n_false_alarms"),
        auc.alias("area_under_roc"),
        avg(F.pow(probability - actual, 2)).alias("brier_score"),
        avg((F.round(probability) == actual).cast("int")).alias("accuracy"),
    )
