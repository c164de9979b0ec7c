"""Load staged inserts into the five source tables as a full rebuild or an incremental append.

The tables are plain Parquet directories, ``<base_dir>/<table>.parquet``, so extracts can run right
after a load. Each load writes its reports under ``<base_dir>/loads/<load name>``::

    outcomes      every staged row with its outcome
    quarantine    rejected rows with the rejection reason
    counts        staged, loaded, rejected and current total row counts per table

Loaded rows get the load timestamp as ``modified_at`` and a row version above all earlier ones, even
after a rebuild, so that the delta jobs pick them up.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import timestamp_literal
from wardline.operators import loading
from wardline.operators.reconciliation import row_counts
from wardline.operators.shaping import union_by_name
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.run_log import RunLog
from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import SourceTables, read_tables, table_path

_REBUILD_COLUMNS = {"staged": "string", "rv": "bigint", "loaded_at": "timestamp_ntz"}


class LoadResult(NamedTuple):
    """The tables and reports of a completed load, read back from storage."""

    tables: SourceTables
    outcomes: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def rebuild_tables(
    staged: DataFrame, base_dir: str, loaded_at: datetime | None = None
) -> LoadResult:
    """Overwrite the five tables with the valid staged rows. The rebuild is idempotent."""
    spark = staged.sparkSession
    report_dir = f"{base_dir}/loads/rebuild"
    history = RunLog(spark, f"{report_dir}/history", _REBUILD_COLUMNS)
    paths = {name: table_path(base_dir, name) for name in SourceTables._fields}
    existing_names = [name for name, path in paths.items() if files.exists(spark, path)]
    highest_rv = _get_max_value("rv", read_tables(spark, base_dir, *existing_names))
    entry = history.last_entry()
    fingerprint = _fingerprint(staged)
    if entry.get("staged") != fingerprint or highest_rv > entry["rv"]:
        rv = max(highest_rv, entry.get("rv", 0)) + 1
        entry = {
            "staged": fingerprint,
            "rv": rv,
            "loaded_at": str(loaded_at or datetime.now()),
        }
        history.append(**entry)
    loaded_at = datetime.fromisoformat(entry["loaded_at"])
    outcomes_df = _write_outcomes(
        loading.validate_staged_rows(staged),
        report_dir,
        entry["rv"],
        loaded_at,
        highest_id=0,
    )
    copy_tables(_build_new_rows(outcomes_df), base_dir)
    return _write_reports(outcomes_df, base_dir, report_dir)


def append_to_tables(
    staged: DataFrame, base_dir: str, load_name: str, loaded_at: datetime | None = None
) -> LoadResult:
    """Append the valid staged rows to the tables, continuing their id and row version sequences.

    Existing files are never rewritten. The outcomes and new rows are written under ``load_name``
    before any table changes, then the new files are moved into place. Rerunning the same name
    resumes an interrupted load without adding duplicates, and fails if the staged rows differ.
    """
    spark = staged.sparkSession
    report_dir = f"{base_dir}/loads/{load_name}"
    pending_dir = f"{base_dir}/loads/{load_name}/waiting"
    n_rebuilds = files.find_last_entry_number(
        spark, f"{base_dir}/loads/rebuild/history"
    )
    files.record_or_verify_settings(
        spark,
        report_dir,
        staged_rows=_fingerprint(staged),
        n_rebuilds_before=n_rebuilds,
    )
    if files.exists(spark, pending_dir):
        outcomes_df = _assign_new_ids(spark.read.parquet(f"{report_dir}/outcomes"))
    else:
        existing = SourceTables.read(spark, base_dir)
        rv = _get_max_value("rv", existing) + 1
        highest_id = _get_max_value("id", [existing.dependents])
        validated_df = loading.validate_staged_rows(staged, existing)
        outcomes_df = _write_outcomes(
            validated_df, report_dir, rv, loaded_at or datetime.now(), highest_id
        )
        with files.replacing(spark, pending_dir) as temp_dir:
            copy_tables(_build_new_rows(outcomes_df), temp_dir)
    for table in SourceTables._fields:
        _move_in(spark, table_path(pending_dir, table), table_path(base_dir, table))
    return _write_reports(outcomes_df, base_dir, report_dir)


def copy_tables(tables: SourceTables, base_dir: str) -> None:
    """Write the five tables to ``base_dir``, overwriting any that already exist."""
    writes = [
        partial(files.write_table, df, table_path(base_dir, name))
        for name, df in tables.by_name().items()
    ]
    run_concurrently(tables.person.sparkSession, *writes)


def _fingerprint(staged: DataFrame) -> str:
    """Return the row count and sum of row hashes, independent of row order and partitioning."""
    row_hash = F.xxhash64(F.to_json(F.struct(*SCHEMAS["load_rows"])))
    return ":".join(
        map(
            str, staged.agg(F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
        )
    )


def _get_max_value(column: str, tables: Sequence[DataFrame]) -> int:
    dfs = [df.select(column) for df in tables]
    return (dfs and union_by_name(dfs).agg(F.max(column)).first()[0]) or 0


def _write_outcomes(
    validated_df: DataFrame,
    report_dir: str,
    rv: int,
    loaded_at: datetime,
    highest_id: int,
) -> DataFrame:
    """Write each staged row's outcome with the metadata a resumed load needs to reproduce it."""
    metadata_columns = {
        "rv": F.lit(rv).cast("bigint"),
        "modified_at": timestamp_literal(loaded_at),
        "highest_id": F.lit(highest_id).cast("bigint"),
    }
    return _assign_new_ids(
        files.write_table(
            validated_df.withColumns(metadata_columns), f"{report_dir}/outcomes"
        )
    )


def _assign_new_ids(outcomes_df: DataFrame) -> DataFrame:
    return loading.with_new_ids(outcomes_df, F.col("highest_id"))


def _build_new_rows(outcomes_df: DataFrame) -> SourceTables:
    """Conform the loaded rows to the table schemas, filling columns not staged with null."""
    typed_dfs = {
        table: loading.get_typed_rows(outcomes_df, table)
        for table in SourceTables._fields
    }
    return SourceTables.conformed(**typed_dfs)


def _move_in(spark: SparkSession, source: str, target: str) -> None:
    for name in files.list_names(spark, source):
        files.move(spark, f"{source}/{name}", f"{target}/{name}")


def _write_reports(
    outcomes_df: DataFrame, base_dir: str, report_dir: str
) -> LoadResult:
    spark = outcomes_df.sparkSession
    tables = SourceTables.read(spark, base_dir)
    rejected_df = outcomes_df.filter(F.col("outcome") != loading.LOADED).select(
        *SCHEMAS["load_rows"], F.col("outcome").alias("reason")
    )
    totals_df = row_counts(tables).withColumnRenamed("n_rows", "rows_held")
    counts_df = (
        loading.count_outcomes(outcomes_df)
        .join(totals_df, "table_name", "full")
        .fillna(0)
    )
    report_dfs = run_concurrently(
        spark,
        partial(files.write_table, rejected_df, f"{report_dir}/quarantine"),
        partial(files.write_table, counts_df, f"{report_dir}/counts"),
    )
    return LoadResult(tables, outcomes_df, *report_dfs)
