"""Row numbers, ranks and running sums that avoid shuffling a whole group to one partition.

A global window, or one partitioned by a coarse key such as month, sorts each group in one task.
These operators range-partition the data instead, compute within each partition and add an offset
for the preceding partitions. Range boundaries are sampled, so range-partitioned data that is read
twice is checkpointed to ensure both reads see the same boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.skew import broadcast_if_small
from wardline.sources.scratch import materialize
from wardline.sources.tables import create_small_dataframe

_RANGE_COLUMN = "_range"
_ROW_ID_COLUMN = "_slot"
_OFFSET_COLUMN = "_shift"

Materializer = Callable[[DataFrame], DataFrame]


def with_range_id(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id, which increases in sort order."""
    return df.repartitionByRange(*order_by).withColumn(
        output_col, F.spark_partition_id()
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` should have no ties.

    Collects one count per shuffle partition and broadcasts one offset per partition.
    """
    indexed = _with_row_ids(_range_partition_and_sort(df, order_by))
    offsets, next_row_number = [], 1
    for range_id, first_row_id, n_rows in sorted(
        _summarize_runs(indexed, [_RANGE_COLUMN]).collect()
    ):
        offsets.append((range_id, next_row_number - first_row_id))
        next_row_number += n_rows
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, f"{_RANGE_COLUMN} int, {_OFFSET_COLUMN} bigint"
    )
    joined = indexed.join(F.broadcast(offsets_df), _RANGE_COLUMN)
    return joined.select(
        *df.columns, (F.col(_ROW_ID_COLUMN) + F.col(_OFFSET_COLUMN)).alias(output_col)
    )


def with_row_number_from_blocks(
    df: DataFrame,
    block_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number to data already sorted within blocks, such as file splits.

    ``block_cols`` identify a block and are dropped; ``order_by`` sorts blocks by those columns.
    Each block must be contiguous within one partition. The window sums only one count per block.
    """
    indexed = _with_row_ids(df)
    preceding_rows = F.sum("n_rows").over(Window.orderBy(*order_by)) - F.col("n_rows")
    offset = (preceding_rows + 1 - F.col("first_slot")).alias(_OFFSET_COLUMN)
    offsets = materialize(
        _summarize_runs(indexed, block_cols).select(*block_cols, offset)
    )
    joined = indexed.join(broadcast_if_small(offsets), list(block_cols))
    return joined.withColumn(
        output_col, F.col(_ROW_ID_COLUMN) + F.col(_OFFSET_COLUMN)
    ).drop(*block_cols, _ROW_ID_COLUMN, _OFFSET_COLUMN)


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a 1-based rank within each group, along with ``group_size``.

    The ``group_by`` columns must be non-null, and ``order_by`` should have no ties.
    ``materializer`` computes the sorted rows once and returns the stored result.
    """
    indexed = _with_row_ids(
        _range_partition_and_sort(df, [*group_by, *order_by]), materializer
    )
    group_window = Window.partitionBy(*group_by)
    preceding_rows = F.sum("n_rows").over(group_window.orderBy(_RANGE_COLUMN)) - F.col(
        "n_rows"
    )
    offsets = _summarize_runs(indexed, [*group_by, _RANGE_COLUMN]).select(
        *group_by,
        _RANGE_COLUMN,
        (preceding_rows + 1 - F.col("first_slot")).alias(_OFFSET_COLUMN),
        F.sum("n_rows").over(group_window).alias("group_size"),
    )
    joined = indexed.join(
        broadcast_if_small(materialize(offsets)), [*group_by, _RANGE_COLUMN]
    )
    return joined.select(
        *df.columns,
        (F.col(_ROW_ID_COLUMN) + F.col(_OFFSET_COLUMN)).alias(output_col),
        "group_size",
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based rank.

    Up to ``windowGroupLimitThreshold``, Spark keeps only ``n`` rows per group and task before the
    shuffle. Above it, a window would shuffle whole groups, so range-partitioned ranking is used.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        ranked = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked = with_rank(df, group_by, order_by, output_col).drop("group_size")
    return ranked.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group.

    The ``group_by`` and ``sum_cols`` columns must be non-null, and ``order_by`` must have no ties.
    """
    partitioned = materialize(with_range_id(df, [*group_by, *order_by], _RANGE_COLUMN))
    group_window = Window.partitionBy(*group_by)
    range_totals = partitioned.groupBy(*group_by, _RANGE_COLUMN).agg(
        *[F.sum(c).alias(c) for c in sum_cols]
    )
    offsets = range_totals.select(
        *group_by,
        _RANGE_COLUMN,
        *[
            (F.sum(c).over(group_window.orderBy(_RANGE_COLUMN)) - F.col(c)).alias(
                f"_before_{c}"
            )
            for c in sum_cols
        ],
        *[F.sum(c).over(group_window).alias(f"total_{c}") for c in sum_cols],
    )
    partition_window = Window.partitionBy(*group_by, _RANGE_COLUMN).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(offsets, [*group_by, _RANGE_COLUMN]).select(
        *df.columns,
        *[
            (F.sum(c).over(running_window) + F.col(f"_before_{c}")).alias(
                f"running_{c}"
            )
            for c in sum_cols
        ],
        *[f"total_{c}" for c in sum_cols],
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return with_range_id(df, order_by, _RANGE_COLUMN).sortWithinPartitions(*order_by)


def _with_row_ids(df: DataFrame, materializer: Materializer = materialize) -> DataFrame:
    """Add row ids that are consecutive within each partition, and materialize to keep them stable."""
    return materializer(df.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id()))


def _summarize_runs(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = indexed.groupBy(*keys)
    return grouped.agg(
        F.min(_ROW_ID_COLUMN).alias("first_slot"), F.count("*").alias("n_rows")
    )
