"""Column expressions that convert experiment lifts and excess activations into incremental rides."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegain.functions.rules import NEW_NP, NEW_PP, PRE_EXISTING


def round_to_bigint(value: Column) -> Column:
    """Round half to even and cast to bigint, returning null if the value does not fit."""
    return F.rint(value).try_cast("long")


def incremental_fraction(lift: str) -> Column:
    """Return the fraction of observed rides attributable to a relative lift, e.g. 20% for a 25% lift."""
    return 1 - 1 / (1 + F.col(lift))


def segment_share() -> Column:
    """Return the excess activation share for the row's `user_type`, or null for pre-existing riders."""
    segment = F.col("user_type")
    return F.when(segment == NEW_PP, F.col("pp_share")).when(
        segment == NEW_NP, F.col("np_share")
    )


def incremental_weight(segment: Column) -> Column:
    """Return the fraction of a ride attributable to the launch, using the row's weekly lifts and shares.

    Riders who would have activated anyway get the pre-existing rider lift. Excess PP riders get their
    own lift. Excess NP riders are fully incremental, since they would not have ridden otherwise.
    """
    baseline = incremental_fraction("pre_existing_rider_lift")
    pp_share = F.col("pp_share")
    np_share = F.col("np_share")
    excess_pp = incremental_fraction("new_rider_pp_lift")
    return (
        F.when(segment == PRE_EXISTING, baseline)
        .when(segment == NEW_PP, (1 - pp_share) * baseline + pp_share * excess_pp)
        .when(segment == NEW_NP, (1 - np_share) * baseline + np_share)
    )
