"""Test table storage, run state and the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from featuresieve import Layout, SelectionError
from featuresieve.concurrency import run_concurrently
from featuresieve.sources import files, keyed_table, tables, workspace
from featuresieve.sources.keyed_table import KeyedTable
from tests.support import make_df

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
VERSIONED_SCHEMA = "id int, day date, version int, x string"


@pytest.fixture
def stored(spark, tmp_path) -> KeyedTable:
    initial_df = make_df(
        spark, [(1, JANUARY, None, "old"), (1, FEBRUARY, 5, "kept")], VERSIONED_SCHEMA
    )
    table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["id", "day"], ["version"]
    )
    table.create(initial_df)
    return table


def test_upsert_keeps_latest_version_and_is_idempotent(spark, stored):
    updates = [(1, JANUARY, 2, None), (1, JANUARY, 1, "late"), (2, JANUARY, 1, "new")]
    for _ in range(2):
        stored.upsert(make_df(spark, updates, VERSIONED_SCHEMA))

    assert sorted(stored.read().collect()) == [
        updates[0],
        (1, FEBRUARY, 5, "kept"),
        updates[2],
    ]


def test_upsert_spanning_multiple_months_writes_only_batch_rows(
    spark, stored, tmp_path
):
    for version in range(6):
        existing_parts = set(tmp_path.glob("data/*"))
        batch = [
            (version + 2, date(2024, month, 1), version, "x") for month in range(1, 13)
        ]
        stored.upsert(make_df(spark, batch * 2, VERSIONED_SCHEMA))
        (new_part,) = set(tmp_path.glob("data/*")) - existing_parts
        assert sorted(spark.read.parquet(str(new_part)).collect()) == batch
    assert stored.read().count() == 2 + 6 * 12


def test_compaction_skips_large_part_and_deletes_only_current_run_parts(
    spark, tmp_path, monkeypatch
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), large_df.schema, ["id"], ["version"])

    def make_updates(version: int):
        return spark.range(3).withColumn("version", F.lit(version))

    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    large_df = spark.range(50_000).withColumn("version", F.lit(0))
    open_table().create(large_df)
    (base_part,) = tmp_path.glob("data/*")
    open_table().upsert(make_updates(1))
    prior_run_parts = set(tmp_path.glob("data/*"))
    table = open_table()
    for version in range(2, 8):
        table.upsert(make_updates(version))

    assert sorted(table.read().groupBy("version").count().collect()) == [
        (0, 49_997),
        (7, 3),
    ]
    assert (
        prior_run_parts < set(tmp_path.glob("data/*"))
        and str(base_part) not in table.superseded()
    )
    assert len(table.superseded()) == 3


def test_interrupted_upsert_leaves_table_unchanged(spark, stored, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    rows_before = sorted(stored.read().collect())
    monkeypatch.setattr(files, "write_json", raise_interrupted)
    with pytest.raises(InterruptedError):
        stored.upsert(make_df(spark, [(1, JANUARY, 9, "lost")], VERSIONED_SCHEMA))
    assert sorted(stored.read().collect()) == rows_before


def test_record_log_entries_are_write_once(spark, tmp_path):
    log = files.RecordLog(spark, str(tmp_path / "log"))
    for index in range(6):
        assert len(log) == index
        log.write(index, {"café": index})
    assert log.read(4) == {"café": 4}
    with pytest.raises(FileExistsError):
        log.write(4, {})


def test_catalog_table_is_read_from_nested_directories(spark, tmp_path):
    for subdir in ("2024/first", "2024/second/deeper"):
        spark.range(5).write.parquet(str(tmp_path / subdir))
    spark.sql(f"CREATE TABLE nested (id bigint) USING parquet LOCATION '{tmp_path}'")
    assert spark.read.table("nested").count() == 0
    assert tables.read_catalog_table(spark, "nested").count() == 10
    assert tables.read_parquet(spark, str(tmp_path)).count() == 10
    with tables.external_table(spark, str(tmp_path)) as table_name:
        assert tables.read_catalog_table(spark, table_name).count() == 10


def test_partitioned_table_preserves_partition_column(spark, tmp_path):
    spark.range(6).withColumn("part", F.expr("int(id % 2)")).write.parquet(
        str(tmp_path / "table"), partitionBy="part"
    )
    with tables.external_table(spark, str(tmp_path / "table")) as table_name:
        assert (
            tables.read_catalog_table(spark, table_name).filter("part = 1").count() == 3
        )
    assert spark.read.parquet(str(tmp_path / "table")).count() == 6


@pytest.mark.parametrize("features", [["nowhere"], ["target"], ["segment", "segment"]])
def test_invalid_feature_selection_writes_nothing(spark, candidates_path, features):
    with tables.external_table(spark, candidates_path) as table_name, pytest.raises(
        SelectionError
    ):
        tables.write_selected_table(
            spark, table_name, "never_written", features, Layout()
        )
    assert not spark.catalog.tableExists("never_written")


def test_failed_write_preserves_existing_output(spark):
    layout = Layout(("id",), "y")
    df = spark.range(4).selectExpr("id", "0 AS y", "1 AS x")
    df.createOrReplaceTempView("arriving")
    tables.write_selected_table(spark, "arriving", "default.`published`", ["x"], layout)
    df.withColumn("x", F.expr("int(raise_error('stop'))")).createOrReplaceTempView(
        "arriving"
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        tables.write_selected_table(spark, "arriving", "published", ["x"], layout)
    assert sorted(spark.read.table("published").collect()) == df.collect()


def test_scratch_space_cleans_up_only_files_created_in_its_scope(spark, shared):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    retained_df = workspace.stage(workspace.checkpoint(spark.range(3)))
    paths_before = {*shared.iterdir(), *checkpoint_dir.iterdir()}
    with workspace.scratch_space():
        run_concurrently(
            spark, [lambda: workspace.stage(workspace.checkpoint(retained_df))]
        )
        assert len({*shared.iterdir(), *checkpoint_dir.iterdir()} - paths_before) == 2
    assert {*shared.iterdir(), *checkpoint_dir.iterdir()} == paths_before


def mock_cluster_session(conf: dict):
    """Return a mock Spark session on YARN, since tests cannot start a real cluster."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(SelectionError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_cluster_session({}))
