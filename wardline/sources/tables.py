"""Read input tables from ``<folder>/<name>.parquet`` using their declared schemas."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.sources.schemas import SCHEMAS, VALUE_COLUMNS, to_ddl, primary_key


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, folder, name) for name in names]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Rename and cast a source table's columns to match its declared schema.

    Matching is case-insensitive and treats spaces as underscores, so "First Name" is accepted.
    Key and value columns are required; others, such as change tracking columns, default to null.
    """
    input_columns = {
        column.lower().replace(" ", "_"): df[f"`{column}`"] for column in df.columns
    }
    required = {
        primary_key(name),
        "person_id",
        *(column.name for column in VALUE_COLUMNS[name]),
    }
    if missing := required - input_columns.keys():
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    output_columns = [
        input_columns.get(column, F.lit(None)).cast(data_type).alias(column)
        for column, data_type in SCHEMAS[name].items()
    ]
    return df.select(output_columns)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class SourceTables(NamedTuple):
    """The five source system tables. Accepts any DataFrames with the expected columns."""

    person: DataFrame
    casenotes: DataFrame
    arrears: DataFrame
    address: DataFrame
    dependents: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*read_tables(spark, folder, *cls._fields))

    @classmethod
    def conformed(cls, **tables: DataFrame) -> Self:
        """Build from external DataFrames, e.g. ``spark.read.jdbc``. See ``conform_to_schema``."""
        return cls(**{name: conform_to_schema(df, name) for name, df in tables.items()})

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


class RiskTables(NamedTuple):
    """The input tables for building risk features and labels."""

    person: DataFrame
    address: DataFrame
    areas: DataFrame
    casenotes: DataFrame
    care_events: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*read_tables(spark, folder, *cls._fields))
