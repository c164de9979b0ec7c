"""DataFrame reshaping helpers used throughout the library."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "all"
UNKNOWN = "unknown"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_entries(
    key_col: str, entries: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build a generator that emits one row per entry: its key in ``key_col``, then its columns."""
    structs = [
        F.struct(F.lit(key).alias(key_col), *alias_columns(columns))
        for key, columns in entries.items()
    ]
    return F.inline(F.array(*structs))


def coalesce_unknown(value: Column) -> Column:
    """Cast the value to string, replacing null with 'unknown'."""
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN))


def explode_segments(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per ``dimension``, with its value in ``segment``."""
    segments = {
        name: {"segment": coalesce_unknown(value)} for name, value in dimensions.items()
    }
    return df.select("*", unpivot_entries("dimension", segments))


def count_distinct_ids(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Compute the exact distinct count of bigint ids, grouped by all other columns.

    Ids are packed into 64-bit bitmaps, so nearby ids share a single shuffle row.
    """
    group_by = [column for column in df.columns if column != id_col]
    bit_mask = F.expr(f"shiftleft(1L, int({id_col} & 63))")
    bitmaps = df.groupBy(*group_by, F.shiftright(id_col, 6)).agg(
        F.bit_or(bit_mask).alias("_word")
    )
    return bitmaps.groupBy(group_by).agg(F.sum(F.bit_count("_word")).alias(output_col))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that references it. Producing
    the columns with a generator blocks that predicate pushdown.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))
