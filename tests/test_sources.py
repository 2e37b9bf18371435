"""Tests for CSV input and output, quarantined records and batch tables."""

from datetime import datetime

from pyspark.sql.functions import lit

from rimewatch.operators.quality import deduplicate_readings
from rimewatch.plans.loading import load_reading_logs, load_readings
from rimewatch.runtime import session_settings
from rimewatch.schema import UPLOAD_SERIES
from rimewatch.sources.archives import unpack_files
from rimewatch.sources.tables import BatchTable, read_table
from tests.comparing import assert_same_rows
from tests.odd_fleet import BAD_LINES, GOOD_LINES, HEADER, make_csv_line


def test_rejected_lines_are_quarantined_with_position_text_and_reason(
    spark, odd_dir, tmp_path
):
    valid_df, quarantine_df = load_readings(
        read_table(spark, odd_dir, "reading_files"), str(tmp_path)
    )
    rejects = {
        (r.file_id, r.line_no): (r.text, r.reason) for r in quarantine_df.collect()
    }
    for line_no, reject in enumerate(BAD_LINES.items(), start=len(GOOD_LINES) + 3):
        assert rejects.pop((0, line_no)) == reject
    reasons = {position: reason for position, (_, reason) in rejects.items()}
    bad_header_lines = [
        (5, 1),
        (7, 1),
        (7, 2),
        (7, 3),
        (8, 1),
        (8, 2),
        (9, 1),
        (9, 2),
        (9, 4),
    ]
    assert reasons == {(3, 1): "empty", (4, 1): "empty"} | dict.fromkeys(
        bad_header_lines, "bad_header"
    )

    loaded = valid_df.filter("file_id = 1").orderBy("line_no").collect()
    assert [row.line_no for row in loaded] == list(range(3, 3 + len(GOOD_LINES)))
    assert loaded[4].ts == datetime(2025, 3, 30, 2, 31, 0, 500_000)
    assert [row.facility for row in loaded[3:6]] == [
        "NaN",
        ' Dock "A", 冷蔵 ',
        "back\\slash\\",
    ]
    last = loaded[6]
    assert (last.temperature_c, last.humidity_pct, last.airflow_ms) == (None, None, 5)


def test_log_lines_are_numbered_and_validated_across_file_splits(spark, tmp_path):
    # All data here is synthetic, including the malformed lines and unusual file names.
    header = HEADER.replace("ts,", "Timestamp,", 1).replace("_kwh", "_kWh")
    lines = [
        make_csv_line(temperature_c=str(n), airflow_ms="NaN") for n in range(2, 502)
    ]
    malformed = BAD_LINES | {
        "2025-03": "wrong_field_count",
        make_csv_line(ts="2025-03"): "bad_ts",
    }
    log_without_ids = f"{header}\n{make_csv_line()}\n".replace(
        "sensor_id,facility,", ""
    )
    files = {
        "a log.csv": "\ufeff" + "\r\n".join([header, *lines, "", *malformed]),
        "b%20é.csv": log_without_ids.replace("plain,Quay,", ""),
        "c.csv": "",
        "d.csv": f"{HEADER}\n{make_csv_line()}",
    }
    (tmp_path / "logs").mkdir()
    for name, text in files.items():
        (tmp_path / "logs" / name).write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        valid_df, quarantine_df = load_reading_logs(
            spark, f"{tmp_path}/logs", str(tmp_path)
        )

    *first_file_rows, last = valid_df.orderBy("file_id", "line_no").collect()
    assert [(row.line_no, row.temperature_c) for row in first_file_rows] == [
        (n, n) for n in range(2, 502)
    ]
    assert (last.file_id, last.sensor_id, last.facility, last.temperature_c) == (
        1,
        None,
        None,
        -20,
    )
    first = (
        deduplicate_readings(valid_df, UPLOAD_SERIES)
        .filter("sensor_id = 'plain'")
        .first()
    )
    assert (first.ts, first.line_no, first.airflow_ms) == (
        datetime(2025, 3, 30, 2, 30),
        2,
        None,
    )
    rejects = sorted(
        quarantine_df.select("file_id", "line_no", "text", "reason").collect()
    )
    assert rejects == [
        *(
            (0, line_no, *reject)
            for line_no, reject in enumerate(malformed.items(), start=503)
        ),
        (2, 1, "", "empty"),
        (3, 1, HEADER, "bad_header"),
        (3, 2, make_csv_line(), "bad_header"),
    ]


def test_archived_files_are_restored_byte_for_byte(spark, tmp_path):
    chunks = [
        (9, "a", 1, "é\nend"),
        (2, "a", 1, "\ufeffone\r"),
        (3, "a", -4, ""),
        (1, "x", 1, ""),
    ]
    df = spark.createDataFrame(chunks, ["piece_id", "folder", "file_id", "content"])
    unpack_files(df, ["a", "b"], f"{tmp_path}/some logs")
    files = {path.name: path.read_bytes().decode() for path in tmp_path.glob("*/*/*")}
    assert files == {"1.csv": "\ufeffone\ré\nend", "-4.csv": ""}
    assert load_reading_logs(
        spark, f"{tmp_path}/some logs/b", str(tmp_path)
    ).rows.isEmpty()


def test_batch_writes_are_idempotent_and_incomplete_batches_are_ignored(
    spark, tmp_path
):
    def make_df(n_keys: int, value: str | None):
        return spark.range(n_keys).withColumn("value", lit(value).cast("string"))

    table = BatchTable(spark, str(tmp_path))
    table.write(make_df(2, "old"), 9)
    table.write(make_df(2, "repeated"), 9)
    table.append(make_df(3, "interrupted"))
    (tmp_path / "batch=10" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), make_df(2, "old"))

    table.append(make_df(1, None))
    assert table.batches() == [9, 10]
    assert sorted(table.current(["id"]).collect()) == [(0, None), (1, "old")]
