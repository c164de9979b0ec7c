"""Build small input tables from dictionaries. Omitted columns default to null."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.sources.schemas import SCHEMAS, to_ddl
from wardline.sources.tables import SourceTables, table_path

Rows = Iterable[Mapping]


def table(spark: SparkSession, table_name: str, rows: Rows = ()) -> DataFrame:
    """Create a DataFrame from rows using the input table's declared schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), _spark_schema(table_name)
    )


def source_tables(spark: SparkSession, **rows_by_table: Rows) -> SourceTables:
    """Build the five source tables. Unspecified tables are empty."""
    return SourceTables(
        *(
            table(spark, table_name, rows_by_table.get(table_name, ()))
            for table_name in SourceTables._fields
        )
    )


def write_tables(tables_dir: Path, **rows_by_table: Rows) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_rows(
            table_path(str(tables_dir), table_name),
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(tables_dir)


def write_rows(path: Path | str, table_name: str, rows: Rows) -> None:
    """Write rows of an input table as one Parquet file."""
    pq.write_table(_to_arrow_table(table_name, rows), path)


def _spark_schema(table_name: str) -> StructType:
    return StructType.fromDDL(to_ddl(SCHEMAS[table_name]))


def _to_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - SCHEMAS[
        table_name
    ].keys()
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(_spark_schema(table_name)))
