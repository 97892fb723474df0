"""Weekly time series helpers. Each series has at most one row per week, so the date range bounds window sizes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, add_weeks, weeks_between


def build_week_spine(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Generate one `starting_week_date` per week from `first` (a Monday) through `last`, inclusive."""
    week_offsets = spark.range((last - first).days // 7 + 1, numPartitions=1)
    return week_offsets.select(add_weeks(first, F.col("id").cast("int")).alias(WEEK))


def fill_weeks(
    series: DataFrame, by: Sequence[str], last: date | None = None, fill: int | None = 0
) -> DataFrame:
    """Fill gaps in each series from its first `week` through `last` (a Monday), which defaults to its last week."""
    next_week = F.lead("week").over(Window.partitionBy(*by).orderBy("week"))
    span_weeks = weeks_between(
        "week", F.coalesce(next_week, add_weeks(last or "week", 1))
    )
    offset = F.col("_offset")
    value_columns = [column for column in series.columns if column not in (*by, "week")]
    return (
        series.withColumn("_span", span_weeks)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
        .select(
            *by,
            add_weeks("week", offset).alias("week"),
            *(
                F.when(offset == 0, F.col(column)).otherwise(fill).alias(column)
                for column in value_columns
            ),
        )
    )


def with_lags(
    series: DataFrame, by: Sequence[str], column: str, lags: int
) -> DataFrame:
    """Add `<column>_lag1` to `<column>_lag<lags>`, backfilling leading rows with the first lagged value, if any."""
    window = Window.partitionBy(*by).orderBy("week")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_lag_column(lag: int) -> Column:
        backfill = F.when(
            F.count("*").over(full_window) > lag, F.first(column).over(full_window)
        )
        return F.coalesce(F.lag(column, lag).over(window), backfill)

    return series.withColumns(
        {f"{column}_lag{lag}": build_lag_column(lag) for lag in range(1, lags + 1)}
    )


def split_at_launch(
    series: DataFrame,
    launch: date,
    *,
    inclusive: bool,
    labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Label each week with a pre- or post-launch `phase`. If `inclusive`, the launch week is pre-launch."""
    is_pre_launch = F.col("week") <= launch if inclusive else F.col("week") < launch
    return series.withColumn(
        "phase", F.when(is_pre_launch, labels[0]).otherwise(labels[1])
    )


def running_total(column: str, by: Sequence[str] = ()) -> Column:
    """Return the running sum by `starting_week_date`. A null input yields null for that row; later sums ignore it."""
    window = Window.partitionBy(*by).orderBy(WEEK)
    return F.when(F.col(column).isNotNull(), F.sum(column).over(window))
