"""Command-line interface."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from rimewatch.models.forest import Forest, ForestSettings
from rimewatch.operators.drift import DriftRule
from rimewatch.operators.rolling import SPIKE_RULE, FlatlineRule, ZScoreRule
from rimewatch.operators.verdicts import Rules, filter_positives
from rimewatch.plans import detection
from rimewatch.plans.backfill import ReadingHistory
from rimewatch.plans.holdout import score_with_forest
from rimewatch.plans.refresh import VerdictStore
from rimewatch.queries import inputs
from rimewatch.queries.catalog import QUERIES
from rimewatch.runtime import build_session
from rimewatch.schema import READINGS_SCHEMA, UPLOADS_SCHEMA, MissingColumnsError
from rimewatch.sources.csv_files import publish_csv
from rimewatch.sources.tables import publish
from rimewatch.streaming import aggregates, sequences, stateless
from rimewatch.streaming.detection import LiveDetection
from rimewatch.streaming.feed import read_feed
from rimewatch.streaming.job import StreamJob

_RUNNERS_BY_FORMAT = {
    "parquet": detection.run_on_tables,
    "csv": detection.run_on_csv,
    "uploads": detection.run_on_uploads,
}
_STREAM_JOBS = {
    "file-ingest": stateless.FileIngest,
    "threshold-alerts": stateless.ThresholdAlerts,
    "forest-scoring": stateless.ForestScoring,
    "deduplicate": aggregates.Deduplication,
    "hourly-baselines": aggregates.HourlyBaselines,
    "temperature-incidents": aggregates.TemperatureIncidents,
    "sensor-status": aggregates.SensorStatus,
    "spike-alerts": sequences.FlatlineSpikeAlerts,
    "drift-alerts": sequences.DriftAlerts,
    "silence-alerts": sequences.SilenceAlerts,
    "detection": LiveDetection,
}
_FILES_PER_BATCH = 1000


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except MissingColumnsError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rimewatch", description="Find anomalies in sensor telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the ready-made queries.")

    def add_command(name: str, action, **path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    run = add_command(
        "run", _run, readings="the readings", output="folder for results and reports"
    )
    run.add_argument("--labels", help="labels to score the verdicts against")
    run.add_argument("--input-format", choices=_RUNNERS_BY_FORMAT, default="parquet")
    run.add_argument("--zscore-window", type=int, default=ZScoreRule.window)
    run.add_argument("--zscore-threshold", type=float, default=ZScoreRule.threshold)
    run.add_argument("--flatline-window", type=int, default=FlatlineRule.window)
    run.add_argument("--drift-window", type=int, default=DriftRule.window)
    run.add_argument("--drift-threshold", type=float, default=DriftRule.threshold)
    run.add_argument(
        "--spikes", action="store_true", help="also use z-scores that can fire"
    )
    run.add_argument(
        "--scores", action="store_true", help="publish the scores behind the flags"
    )
    fit = add_command(
        "fit", _fit, readings="Parquet readings", model="folder for the model"
    )
    for subparser in (run, fit):
        subparser.add_argument("--trees", type=int, default=ForestSettings.trees)
        subparser.add_argument(
            "--contamination", type=float, default=ForestSettings.contamination
        )
        subparser.add_argument("--seed", type=int, default=ForestSettings.seed)
    add_command(
        "score",
        _score,
        readings="Parquet readings",
        model="a saved model",
        output="folder",
    )

    refresh = add_command(
        "refresh", _refresh, readings="Parquet readings", output="the verdicts"
    )
    refresh.add_argument(
        "--through",
        type=date.fromisoformat,
        default=date.max,
        help="the last day to take in",
    )

    backfill = add_command(
        "backfill", _backfill, uploads="table of files", output="the history"
    )
    backfill.add_argument(
        "--readings", help="Parquet readings to start a new history from"
    )

    query = add_command("query", _query, data="folder of the fleet's tables")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output", help="folder to store the result in, instead of a preview"
    )
    query.add_argument(
        "--csv", action="store_true", help="store CSV instead of Parquet"
    )

    stream = add_command(
        "stream", _stream, feed="folder that Parquet files land in", output="folder"
    )
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--data", help="the fleet's tables, for limits or as history to fit on"
    )
    stream.add_argument(
        "--model", help="the model's folder, for forest-scoring and detection"
    )
    stream.add_argument("--files-per-batch", type=int, default=_FILES_PER_BATCH)
    stream.add_argument(
        "--batch-rows", type=int, default=0, help="rows to size the state for"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(
        trees=args.trees, contamination=args.contamination, seed=args.seed
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all detectors and publish results and reports."""
    window = args.zscore_window
    zscore_rule = ZScoreRule(window, min_periods=min(ZScoreRule.min_periods, window))
    if args.spikes:
        zscore_rule = replace(SPIKE_RULE, window=window, min_periods=window)
    rules = Rules(
        flatline=FlatlineRule(window=args.flatline_window),
        drift=DriftRule(window=args.drift_window, threshold=args.drift_threshold),
        zscore=replace(zscore_rule, threshold=args.zscore_threshold),
    )
    detector = detection.Detector(rules, _build_forest_settings(args), args.scores)
    runner = _RUNNERS_BY_FORMAT[args.input_format]
    results = runner(spark, args.readings, args.labels, args.output, detector)
    print(f"Flagged {filter_positives(results).count()} of {results.count()} readings.")
    if args.input_format != "parquet":
        for name in ("readings", "labels") if args.labels else ("readings",):
            quarantine_path = f"{args.output}/{name}_quarantine"
            if rejected_count := spark.read.parquet(quarantine_path).count():
                print(f"Rejected {rejected_count} lines; see {quarantine_path}.")


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the isolation forest and save it."""
    readings = spark.read.parquet(args.readings)
    Forest.fit(readings, settings=_build_forest_settings(args)).save(args.model)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score readings with a saved forest."""
    scores = score_with_forest(spark.read.parquet(args.readings), args.model)
    publish(scores, args.output, "scores")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored rule verdicts up to date with the daily loads."""
    store = VerdictStore(spark, args.output)
    store.catch_up(spark.read.parquet(args.readings), args.through)
    print(f"{len(store.done_loads())} loads are done.")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge uploaded CSV exports into the stored history."""
    history = ReadingHistory(spark, args.output)
    if args.readings:
        history.store(spark.read.parquet(args.readings))
    history.merge(spark.read.parquet(args.uploads))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        (publish_csv if args.csv else publish)(result, args.output, args.name)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job; without --every it catches up and stops."""
    job = _build_stream_job(spark, args)
    schema = (
        UPLOADS_SCHEMA if isinstance(job, stateless.FileIngest) else READINGS_SCHEMA
    )
    feed = read_feed(spark, args.feed, schema, args.files_per_batch)
    if args.every:
        job.start(feed, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(feed)


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    def require_option(option: str) -> str:
        if not getattr(args, option):
            raise SystemExit(f"{args.job} needs --{option}")
        return getattr(args, option)

    job_class = _STREAM_JOBS[args.job]
    job_kwargs = {"batch_rows": args.batch_rows}
    if job_class in (stateless.ThresholdAlerts, aggregates.TemperatureIncidents):
        job_kwargs["limits"] = inputs.limits(spark, require_option("data"))
    if job_class in (stateless.ForestScoring, LiveDetection):
        job_kwargs["model_folder"] = require_option("model")
    job = job_class(spark, args.output, **job_kwargs)
    needs_fit = (
        job_class is sequences.DriftAlerts or job_class is LiveDetection and args.data
    )
    if needs_fit and not job.has_begun():
        job.fit(inputs.readings(spark, require_option("data")))
    return job
