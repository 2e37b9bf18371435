"""End-to-end tests for the command-line interface."""

import pandas as pd
import pytest

from rimewatch.cli import main
from rimewatch.queries.catalog import QUERIES
from rimewatch.sources.tables import table_path
from tests.building import READING_INTERVAL
from tests.odd_fleet import HEADER, START, make_csv_line


def read_csv_folder(folder) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")))


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)


def test_run_flags_and_evaluates_single_sensor_csv(spark, tmp_path, capsys):
    header = HEADER.replace("ts,", "timestamp,", 1).replace(
        "temperature_c", "temperature_C"
    )
    lines = [
        make_csv_line(ts=str(START + i * READING_INTERVAL), temperature_c=str(i % 2))
        for i in range(30)
    ]
    lines[7] = make_csv_line(
        ts=str(START + 7 * READING_INTERVAL), temperature_c="1", airflow_ms=""
    )
    labelled_lines = [
        f"{line},{'1,dropout' if i == 7 else '0,'}" for i, line in enumerate(lines)
    ]
    (tmp_path / "log.csv").write_text("\n".join([header, *lines, "2025-03"]))
    (tmp_path / "key.csv").write_text(
        "\n".join([f"{header},is_anomaly,anomaly_type", *labelled_lines])
    )

    input_args = [f"--readings={tmp_path}/log.csv", f"--labels={tmp_path}/key.csv"]
    options = ["--scores", "--drift-window=5", "--zscore-window=12", "--trees=20"]
    main(
        ["run", "--input-format=csv", *input_args, *options, f"--output={tmp_path}/out"]
    )
    assert capsys.readouterr().out.splitlines() == [
        "Flagged 1 of 30 readings.",
        f"Rejected 1 lines; see {tmp_path}/out/readings_quarantine.",
    ]
    results = read_csv_folder(tmp_path / "out" / "results")
    assert (results["slope_co2"].count(), results["z_temperature_c"].count()) == (
        26,
        30,
    )
    recall = read_csv_folder(tmp_path / "out" / "recall_by_type")
    assert recall.to_numpy().tolist() == [["dropout", 1, 1, 0, 100.0]]


def test_fitted_model_supports_batch_and_streaming_scoring(
    spark, odd_readings, tmp_path
):
    odd_readings.write.parquet(f"{tmp_path}/feed")
    model_arg = f"--model={tmp_path}/model"
    output_arg = f"--output={tmp_path}"
    main(["fit", f"--readings={tmp_path}/feed", model_arg, "--contamination=0.1"])
    main(["score", f"--readings={tmp_path}/feed", model_arg, f"{output_arg}/batch"])
    main(
        [
            "stream",
            "forest-scoring",
            f"--feed={tmp_path}/feed",
            model_arg,
            f"{output_arg}/live",
        ]
    )
    for folder in ("batch", "live"):
        flags = pd.read_parquet(tmp_path / folder / "scores")["flag_isolation_forest"]
        assert flags.mean() == pytest.approx(0.1, abs=0.001)


def test_query_output_is_written_under_query_name(
    spark, odd_dir, odd_readings, tmp_path
):
    main(
        ["query", "load_summary", f"--data={odd_dir}", f"--output={tmp_path}", "--csv"]
    )
    assert (
        read_csv_folder(tmp_path / "load_summary")["n_readings"].sum()
        == odd_readings.count()
    )


def test_invalid_input_exits_with_error_message(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                f"--readings={table_path(odd_dir, 'sensors')}",
                f"--output={tmp_path}",
            ]
        )
    assert "required columns are absent: reading_id, ts" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="needs --data"):
        main(["stream", "drift-alerts", f"--feed={tmp_path}", f"--output={tmp_path}"])
