"""Alternative program assignments to the ride fact's: point-in-time, and by sales list organisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegain.functions.calendar import WEEK, utc_date
from ridegain.functions.rules import COMPANY_PAID_TYPES, ELIGIBLE, MANAGED
from ridegain.operators.joins import lookup_join
from ridegain.operators.programs import PROGRAM_USER
from ridegain.operators.riders import MOST_USED_ALIASES
from ridegain.operators.rides import TAG_COLUMNS
from ridegain.operators.weekly_rides import segment_weeks
from ridegain.settings import Settings
from ridegain.sources.scratch import stage

RAW_TYPE = "business_program_type"
CLEANED_TYPE = "business_program_type_cleaned"


def program_history(program_rides: DataFrame) -> DataFrame:
    """Build a type 2 history of each rider's most used program, ranked by cumulative business rides.

    Cumulative counts never decrease, so the top program on a given day is the running minimum of a sort key
    that starts with the negated count. Every window covers one rider's days, so the date range bounds its size.
    """
    program_columns = [*TAG_COLUMNS, CLEANED_TYPE]
    dated_rides = program_rides.filter(F.col("requested_at").isNotNull())
    daily_counts = dated_rides.groupBy(
        "rider_id", *program_columns, utc_date("requested_at").alias("day")
    ).count()
    cumulative_rides = F.sum("count").over(
        Window.partitionBy("rider_id", *program_columns).orderBy("day")
    )
    tiebreakers = (
        field
        for tag in TAG_COLUMNS
        for field in (F.isnull(tag).alias(f"lacks_{tag}"), tag)
    )
    sort_key = F.struct((-cumulative_rides).alias("rank"), *tiebreakers, CLEANED_TYPE)
    rider_days = daily_counts.withColumn("standing", sort_key).groupBy(
        "rider_id", "day"
    )

    window = Window.partitionBy("rider_id").orderBy("day")
    top_program = F.struct(
        *(
            F.col("best")[column].alias(MOST_USED_ALIASES[column])
            for column in program_columns
        )
    )
    window_columns = {
        "best": F.min("standing").over(window),
        "rides_before": F.sum("count").over(window) - F.col("count"),
        "all_rides": F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    rides_at_interval_end = F.coalesce(F.lead("rides_before").over(window), "all_rides")
    return (
        rider_days.agg(
            F.min("standing").alias("standing"), F.sum("count").alias("count")
        )
        .withColumns(window_columns)
        .withColumn("leader", top_program)
        .withColumn(
            "takes_over", ~F.lag("leader").over(window).eqNullSafe(F.col("leader"))
        )
        .filter("takes_over")
        .select(
            "rider_id",
            F.col("day").alias("valid_from"),
            F.lead("day").over(window).alias("valid_to"),
            "leader.*",
            (rides_at_interval_end - F.col("rides_before")).alias("business_rides"),
        )
    )


def get_eligible_program_users(program_users: DataFrame, orgs: DataFrame) -> DataFrame:
    """Return the program users that the sales list maps to at least one rewards-eligible organisation."""
    eligible_orgs = orgs.filter(F.col("bp_rewards_eligible") == ELIGIBLE).select(
        "org_id"
    )
    eligible_users = lookup_join(
        program_users, eligible_orgs, "org_id", "left_semi", spread_by="bp_user_id"
    )
    return eligible_users.select(F.col("bp_user_id").alias(PROGRAM_USER)).distinct()


def compute_rule_change_impact(
    rides: DataFrame, eligible_users: DataFrame, settings: Settings
) -> DataFrame:
    """Compare managed ride counts under the sales list rule and the ride fact rule, per segment and week.

    `rides` must contain the rides that the report would count if their riders were managed.
    """
    user_key, raw_type, cleaned_type = (
        MOST_USED_ALIASES[column] for column in (PROGRAM_USER, RAW_TYPE, CLEANED_TYPE)
    )
    rider_weeks = rides.groupBy(
        "user_type", WEEK, "rider_id", user_key, raw_type, cleaned_type
    ).count()
    flags = eligible_users.select(
        F.col(PROGRAM_USER).alias(user_key), F.lit(True).alias("is_listed")
    )
    flagged = lookup_join(
        stage(rider_weeks, "rider-weeks"), flags, user_key, spread_by="rider_id"
    )

    is_managed = F.col(cleaned_type).eqNullSafe(MANAGED)
    was_managed = F.when(
        F.col(raw_type).isin(*COMPANY_PAID_TYPES), F.col("is_listed").isNotNull()
    ).otherwise(is_managed)
    conditions = {
        "earlier_rides": was_managed,
        "current_rides": is_managed,
        "gained_rides": is_managed & ~was_managed,
        "lost_rides": was_managed & ~is_managed,
    }
    spine = segment_weeks(rides.sparkSession, settings.launch, settings.report_end)
    return (
        flagged.unionByName(spine, allowMissingColumns=True)
        .groupBy("user_type", WEEK)
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            F.count_if(was_managed != is_managed).alias("moved_riders"),
        )
    )
