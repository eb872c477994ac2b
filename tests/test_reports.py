"""Test that concurrent runs do not overwrite each other's reports."""

import time
from functools import partial

from featuresieve.concurrency import run_concurrently
from featuresieve.sources import reports


def test_concurrent_runs_with_same_start_time_write_separate_reports(
    spark, tmp_path, monkeypatch
):
    original_write_csv = reports.write_csv

    def write_csv_with_delay(report_df, path: str) -> None:
        time.sleep(0.5)
        original_write_csv(report_df, path)

    def publish(run_id: int) -> str:
        report_dfs = {reports.METRICS: spark.range(run_id, run_id + 1)}
        return reports.publish_reports(
            spark, report_dfs, str(tmp_path), "2025-06-01T09-30-00"
        )[reports.METRICS]

    monkeypatch.setattr(reports, "write_csv", write_csv_with_delay)
    paths = run_concurrently(spark, [partial(publish, run_id) for run_id in range(3)])
    assert [reports.read_csv(spark, path, "id int").collect() for path in paths] == [
        [(run_id,)] for run_id in range(3)
    ]
