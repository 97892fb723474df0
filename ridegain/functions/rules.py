"""Business rules for filtering rides and classifying programs and riders.

String comparisons are exact, and rows with a null flag never pass a filter on that flag.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegain.functions.calendar import hours_between, utc_midnight

# Source table values.
FINISHED = "finished"
ELIGIBLE = "Eligible"
COMPANY_PAID_TYPES = ("autopay", "manual expense")

# Cleaned program types.
MANAGED = "managed"
ORGANIC = "organic"
PRE_BTP = "pre-btp"

# Activation types: new to the platform, or previously a personal rider.
NP = "NP"
PP = "PP"

# Rider segments.
PRE_EXISTING = "pre-existing-user"
NEW_PP = "new-user-PP"
NEW_NP = "new-user-NP"
UNIDENTIFIED = "missing_data_to_identify"
USER_TYPES = (PRE_EXISTING, NEW_PP, NEW_NP)


def loaded_since(day: date) -> Column:
    """Check whether a row was loaded on or after `day`. `ds` is compared as a string to allow partition pruning."""
    return F.col("ds") >= day.isoformat()


def is_valid_ride() -> Column:
    """Match finished, non-concierge rides with a non-null payment. Zero and negative payments are valid."""
    return (
        (F.col("ride_status") == FINISHED)
        & ~F.col("is_concierge_ride")
        & F.col("rider_payment_usd").isNotNull()
    )


def is_valid_business_ride() -> Column:
    """Match valid rides that are flagged as business rides."""
    return is_valid_ride() & F.col("is_business_ride")


def is_after_launch(timestamp_col: str, launch: date) -> Column:
    """Check whether a timestamp is on or after the launch. Null timestamps return false."""
    return F.coalesce(F.col(timestamp_col) >= utc_midnight(launch), F.lit(False))


def clean_program_type(
    raw_type: str, activated_at: str, eligibility: str, types_since: date
) -> Column:
    """Map a raw program type to managed, organic or pre-btp; other types pass through.

    A company-paid program is managed only if its organisation is eligible for rewards. A null type is
    inferred from the profile's first activation time, and stays null if that is also missing.
    """
    raw = F.col(raw_type)
    activated = F.col(activated_at)
    cutoff = utc_midnight(types_since)
    inferred_type = F.when(activated < cutoff, PRE_BTP).when(
        activated >= cutoff, ORGANIC
    )
    company_paid_type = F.when(F.col(eligibility) == ELIGIBLE, MANAGED).otherwise(
        ORGANIC
    )
    return F.when(raw.isin(*COMPANY_PAID_TYPES), company_paid_type).otherwise(
        F.coalesce(raw, inferred_type)
    )


def user_type(first_business_ride_at: str, signed_up_at: str, launch: date) -> Column:
    """Segment a rider by whether their first business ride, and then their signup, precede the launch."""
    return (
        F.when(F.col(first_business_ride_at).isNull(), UNIDENTIFIED)
        .when(~is_after_launch(first_business_ride_at, launch), PRE_EXISTING)
        .when(is_after_launch(signed_up_at, launch), NEW_NP)
        .otherwise(NEW_PP)
    )


def sub_user_type(segment: str, cleaned_type: str) -> Column:
    """A rider's segment and program in one label, such as 'new-user-PP-managed'."""
    is_known = (F.col(segment) != UNIDENTIFIED) & F.col(cleaned_type).isin(
        MANAGED, ORGANIC
    )
    return F.when(is_known, F.concat_ws("-", segment, cleaned_type)).otherwise(
        UNIDENTIFIED
    )


def activation_type(first_ride_at: str, activated_at: str) -> Column:
    """Return PP if the rider's first ride was at least 24 elapsed hours before activation, otherwise NP."""
    return F.when(hours_between(first_ride_at, activated_at) >= 24, PP).otherwise(NP)
