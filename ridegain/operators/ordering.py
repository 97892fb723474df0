"""Skew-resistant first-row, lag and rank operations for groups of any size.

A window partitioned by key sorts all of a key's rows in one task. These helpers give the same results without doing so.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegain.operators.joins import lookup_join
from ridegain.sources.scratch import stage

RANGE_PARTITION_ID = "_slice"


def get_first_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each group's first row in ascending order, nulls last, using an aggregate with a map-side combine.

    The result contains the `by` columns, any `order_by` columns passed by name, and the `carry` columns.
    """
    sort_fields = []
    for i, sort_key in enumerate(order_by):
        sort_value = (
            F.col(sort_key) if isinstance(sort_key, str) else sort_key.alias(f"_key{i}")
        )
        sort_fields += [F.isnull(sort_key).alias(f"_null{i}"), sort_value]
    output_cols = [
        *(sort_key for sort_key in order_by if isinstance(sort_key, str)),
        *carry,
    ]
    first_rows = df.groupBy(*by).agg(
        F.min(F.struct(*sort_fields, *carry)).alias("_first")
    )
    return first_rows.select(*by, *(f"_first.{column}" for column in output_cols))


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into range partitions of roughly equal size and add the partition ID.

    Range boundaries are sampled, so the result is staged to ensure every consumer sees the same partitions.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        ),
        "slices",
    )


def with_previous(
    df: DataFrame, key_col: str, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the previous row's `value_col` per key as `name`. Key and order columns must be non-null and jointly unique."""
    partitioned = _partition_by_range(df, [key_col, *order_by])
    last_rows = partitioned.groupBy(RANGE_PARTITION_ID).agg(
        F.max(F.struct(key_col, *order_by, value_col)).alias("last")
    )
    # Safe to broadcast: one row per range partition, so at most one per shuffle partition.
    boundary_values = last_rows.select(
        F.lead(RANGE_PARTITION_ID)
        .over(Window.orderBy(RANGE_PARTITION_ID))
        .alias(RANGE_PARTITION_ID),
        F.col("last")[key_col].alias(key_col),
        F.col("last")[value_col].alias("_handed_over"),
    )
    window = Window.partitionBy(key_col, RANGE_PARTITION_ID).orderBy(*order_by)
    is_first_row = F.row_number().over(window) == 1
    previous_value = F.when(is_first_row, F.col("_handed_over")).otherwise(
        F.lag(value_col).over(window)
    )
    joined = partitioned.join(
        F.broadcast(boundary_values), [key_col, RANGE_PARTITION_ID], "left"
    )
    return joined.select(*df.columns, previous_value.alias(name))


def with_rank(
    df: DataFrame, group_col: str, value_col: str, name: str, id_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending `value_col` as `name`. Null keys form their own group.

    Ties share a rank and leave gaps. They are counted first, so only distinct values are sorted. `df` is read twice.
    """
    value_counts = _partition_by_range(
        df.groupBy(group_col, value_col).count(), [group_col, F.desc(value_col)]
    )

    def count_preceding(*partition_cols: str, order: Column) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order)
        ) - F.col("count")

    offsets = (
        value_counts.groupBy(group_col, RANGE_PARTITION_ID)
        .agg(F.sum("count").alias("count"))
        .select(
            F.struct(group_col, RANGE_PARTITION_ID).alias("_part"),
            count_preceding(group_col, order=F.asc(RANGE_PARTITION_ID)).alias("offset"),
        )
    )
    rank = 1 + F.col("offset") + count_preceding("_part", order=F.desc(value_col))
    join_key = F.struct(group_col, value_col)
    ranks = (
        value_counts.withColumn("_part", F.struct(group_col, RANGE_PARTITION_ID))
        .join(offsets, "_part")
        .select(join_key.alias("_level"), rank.cast("int").alias(name))
    )
    return lookup_join(
        df.withColumn("_level", join_key), ranks, "_level", spread_by=id_col
    ).drop("_level")
