"""Tests for atomic, non-destructive writes, checkpoint directories and schema conformance."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.results import collect_sorted_rows
from tests.support.stops import stopped_at
from wardline.sources import files, scratch
from wardline.sources.tables import conform_to_schema, create_small_dataframe


@pytest.fixture
def counts(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "day int, key string, n bigint"
    )


def sum_by_day_and_key(df):
    return df.groupBy("day", "key").agg(F.sum("n").alias("n"))


def test_overwrite_archives_previous_output(spark, counts, tmp_path):
    files.write_table(counts((1, "old", 1)), f"{tmp_path}/report")
    written_df = files.write_table(counts((1, "new", 2)), f"{tmp_path}/report")
    assert collect_sorted_rows(written_df) == [(1, "new", 2)]
    (archived_dir,) = (tmp_path / "_superseded").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(archived_dir))) == [(1, "old", 1)]


def test_interrupted_write_preserves_existing_output(spark, counts, tmp_path):
    files.write_table(counts((1, "old", 1)), f"{tmp_path}/report")
    with stopped_at(files, "publish"):
        files.write_table(counts((1, "new", 2)), f"{tmp_path}/report")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (1, "old", 1)
    ]
    assert files.list_names(spark, str(tmp_path)) == ["report"]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = scratch.materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5
    assert str(checkpoint_dir) in scratch.new_scratch_path(spark, "test")


def test_configured_checkpoint_dir_overrides_spark_context_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = scratch.get_shared_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_dir
    assert scratch.get_shared_folder(spark) == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_external_tables_are_conformed_to_declared_schema(spark):
    external_df = create_small_dataframe(
        spark, [(1, "Seen")], "`Person_ID` int, `Case Notes` string"
    )
    notes_df = conform_to_schema(external_df, "casenotes")
    assert notes_df.dtypes[:3] == [
        ("person_id", "bigint"),
        ("case_notes", "string"),
        ("rv", "bigint"),
    ]
    assert collect_sorted_rows(notes_df) == [(1, "Seen", None, None)]
    with pytest.raises(ValueError, match="debt"):
        conform_to_schema(external_df, "arrears")
