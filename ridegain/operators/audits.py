"""Source data quality checks: freshness, referential integrity and rides excluded from the fact table."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import utc_date
from ridegain.functions.rules import FINISHED, loaded_since
from ridegain.operators.joins import lookup_join, union_all
from ridegain.operators.rides import (
    deduplicate_rides,
    eligible_riders,
    enterprise_ride_ids,
    with_confirmation,
)
from ridegain.sources.scratch import stage

BEFORE_CUTOFF = "before_cutoff"
KEPT = "kept"


class JoinRelationship(NamedTuple):
    """A foreign key relationship between two source tables."""

    left_table: str
    left_key: str
    right_table: str
    right_key: str


JOIN_RELATIONSHIPS = (
    JoinRelationship("rides", "ride_id", "enterprise_rides", "ride_id"),
    JoinRelationship("rides", "ride_id", "program_rides", "ride_id"),
    JoinRelationship("rides", "ride_id", "ride_financials", "ride_id"),
    JoinRelationship("rides", "rider_id", "riders", "rider_id"),
    JoinRelationship("enterprise_rides", "org_id", "orgs", "org_id"),
    JoinRelationship("enterprise_rides", "org_id", "org_segments", "org_id"),
    JoinRelationship(
        "program_rides", "business_program_user_id", "program_users", "bp_user_id"
    ),
)

# The event time column of each source table.
EVENT_TIME_COLUMNS = {
    "rides": "requested_at",
    "enterprise_rides": "requested_at",
    "program_user_events": "occurred_at",
}

# Maps each mismatch type to the (ride log, enterprise log) columns to compare.
COMPARED_COLUMNS = {
    "rider_differs": ("rider_id", "passenger_key"),
    "status_differs": ("ride_status", "status"),
    "time_differs": ("requested_at", "requested_at"),
}


def _summarise_date_coverage(name: str, table: DataFrame) -> DataFrame:
    load_date = F.col("ds").cast("date")
    return (
        table.groupBy("ds")
        .count()
        .agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.min(load_date).alias("min_ds"),
            F.max(load_date).alias("max_ds"),
            F.count("ds").alias("days_present"),
        )
    )


def audit_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, `ds` range and number of days missing from that range."""
    coverage = union_all(
        _summarise_date_coverage(name, table) for name, table in tables.items()
    )
    return coverage.withColumn(
        "days_missing", F.datediff("max_ds", "min_ds") + 1 - F.col("days_present")
    )


def compute_load_delays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each source's rows by load delay in days, with the cumulative share loaded within that delay."""

    def get_delays(name: str) -> DataFrame:
        delay = F.datediff(F.col("ds").cast("date"), utc_date(EVENT_TIME_COLUMNS[name]))
        return (
            tables[name]
            .select(F.lit(name).alias("table_name"), delay.alias("delay_days"))
            .dropna()
        )

    table_window = Window.partitionBy("table_name")
    loaded_share = F.sum("row_count").over(table_window.orderBy("delay_days")) / F.sum(
        "row_count"
    ).over(table_window)
    counts = (
        union_all(map(get_delays, tables))
        .groupBy("table_name", "delay_days")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("loaded_share", loaded_share)


def _audit_join(
    relationship: JoinRelationship, left: DataFrame, right: DataFrame
) -> DataFrame:
    def count_by_key(table: DataFrame, key: str, alias: str) -> DataFrame:
        return table.groupBy(F.col(key).alias("key")).agg(F.count("*").alias(alias))

    key_counts = count_by_key(left, relationship.left_key, "rows").join(
        count_by_key(right, relationship.right_key, "partners"), "key", "left"
    )
    left_count = F.col("rows")
    match_count = F.zeroifnull("partners")
    has_key = F.col("key").isNotNull()
    metrics = {
        "left_rows": F.sum(left_count),
        "null_key_rows": F.sum(F.when(~has_key, left_count)),
        "unmatched_rows": F.sum(F.when(has_key & (match_count == 0), left_count)),
        "multiplied_rows": F.sum(F.when(match_count > 1, left_count)),
        "joined_rows": F.sum(left_count * F.greatest(match_count, F.lit(1))),
        "max_matches": F.max(match_count),
    }
    return key_counts.agg(
        F.lit(relationship.left_table).alias("left_table"),
        F.lit(relationship.right_table).alias("right_table"),
        *(F.zeroifnull(metric).alias(name) for name, metric in metrics.items()),
    )


def audit_joins(
    tables: Mapping[str, DataFrame],
    relationships: Iterable[JoinRelationship] = JOIN_RELATIONSHIPS,
) -> DataFrame:
    """Count the rows each join would drop or fan out, using per-key counts instead of a row-level join."""
    return union_all(
        _audit_join(rel, tables[rel.left_table], tables[rel.right_table])
        for rel in relationships
    )


def _summarise_enterprise_records(enterprise_rides: DataFrame) -> DataFrame:
    """Return each ride's distinct record count and the min, max and non-null count of each compared column."""

    def summarise_column(column: str) -> Column:
        return F.struct(
            F.min(column).alias("least"),
            F.max(column).alias("greatest"),
            F.count(column).alias("filled"),
        )

    return (
        enterprise_rides.distinct()
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("rows"),
            (F.min("org_id") != F.max("org_id")).alias("several_orgs"),
            *(
                summarise_column(enterprise_col).alias(name)
                for name, (_, enterprise_col) in COMPARED_COLUMNS.items()
            ),
        )
    )


def reconcile(rides: DataFrame, enterprise_rides: DataFrame) -> DataFrame:
    """Compare the ride log with the enterprise log, returning one row per ride and mismatch type.

    At least one record differs from a value if and only if the min or max differs, or only some records are null.
    This allows enterprise records to be pre-aggregated by ride, making the join one-to-one.
    """
    in_ride_log = F.col("is_logged").isNotNull()
    in_enterprise_log = F.col("rows").isNotNull()
    is_business = F.col("is_business_ride").eqNullSafe(True)

    def has_mismatch(stats: Column, expected: Column) -> Column:
        bounds_match = stats["least"].eqNullSafe(expected) & stats[
            "greatest"
        ].eqNullSafe(expected)
        return (
            in_ride_log
            & in_enterprise_log
            & ~(bounds_match & stats["filled"].isin(0, F.col("rows")))
        )

    mismatch_conditions = {
        "missing_enterprise": is_business & ~in_enterprise_log,
        "missing_ride": ~in_ride_log,
        "not_business": in_ride_log & in_enterprise_log & ~is_business,
        "several_orgs": F.col("several_orgs"),
        **{
            name: has_mismatch(F.col(name), F.col(ride_col))
            for name, (ride_col, _) in COMPARED_COLUMNS.items()
        },
    }
    return (
        deduplicate_rides(rides)
        .withColumn("is_logged", F.lit(True))
        .join(_summarise_enterprise_records(enterprise_rides), "ride_id", "full")
        .withColumns(mismatch_conditions)
        .unpivot(["ride_id", "rows"], list(mismatch_conditions), "problem", "applies")
        .filter("applies")
        .select("ride_id", "problem", F.zeroifnull("rows").alias("enterprise_rows"))
    )


def classify_ride_outcomes(
    rides: DataFrame, enterprise_rides: DataFrame, riders: DataFrame, since: date
) -> DataFrame:
    """Label each distinct ride with the first reason it is excluded from the fact table, or 'kept'."""
    exclusion_rules = {
        "not_finished": ~F.col("ride_status").eqNullSafe(FINISHED),
        "concierge": ~F.col("is_concierge_ride").eqNullSafe(False),
        "unpaid": F.isnull("rider_payment_usd"),
        "unknown_purpose": F.isnull("is_business_ride"),
        "no_rider_id": F.isnull("rider_id"),
    }
    unconfirmed_reason = F.when(
        F.col("is_business_ride") & F.isnull("is_confirmed"), "no_enterprise_row"
    )
    exclusion_reason = F.coalesce(
        *(F.when(F.col(reason), reason) for reason in exclusion_rules),
        unconfirmed_reason,
    )
    # Using flags and a date instead of strings lets deduplication use a hash aggregate rather than a sort aggregate.
    flagged = rides.withColumns(
        {**exclusion_rules, "load_date": F.col("ds").cast("date")}
    )
    columns = ["ride_id", "rider_id", "is_business_ride", "load_date"]
    old_rides = deduplicate_rides(flagged.filter(~loaded_since(since))).select(
        *columns, F.lit(BEFORE_CUTOFF).alias("outcome")
    )
    recent_rides = deduplicate_rides(flagged.filter(loaded_since(since)))
    recent_rides = with_confirmation(
        recent_rides, enterprise_ride_ids(enterprise_rides, since)
    )
    checked_rides = stage(
        recent_rides.select(*columns, exclusion_reason.alias("outcome")),
        "ride-outcomes",
    )

    # Rides that pass the ride-level checks inherit their rider's outcome.
    valid_rides = checked_rides.filter(F.isnull("outcome")).drop("outcome")
    rider_outcomes = (
        eligible_riders(valid_rides)
        .join(
            riders.select("rider_id", F.lit(KEPT).alias("outcome")), "rider_id", "left"
        )
        .select(
            "rider_id", F.coalesce("outcome", F.lit("unknown_rider")).alias("outcome")
        )
    )
    classified_by_rider = lookup_join(
        valid_rides, rider_outcomes, "rider_id", spread_by="ride_id"
    ).fillna({"outcome": "rider_not_eligible"})
    return union_all(
        [old_rides, checked_rides.dropna(subset="outcome"), classified_by_rider]
    )
