"""Attribution of incremental rides by ride, organisation and region, and their financial impact."""

from pyspark.sql import DataFrame, SparkSession

from ridegain.functions.calendar import WEEK
from ridegain.models import linear
from ridegain.operators import attribution
from ridegain.operators.activations import BY_REGION_AND_TYPE
from ridegain.operators.incrementality import compute_excess_activations
from ridegain.operators.joins import lookup_join
from ridegain.operators.programs import PROGRAM_USER
from ridegain.settings import DEFAULTS, Settings
from ridegain.study import Study


def _load_financial_totals(study: Study) -> DataFrame:
    return attribution.sum_ride_financials(
        study.warehouse.read("ride_financials"), study.settings.ride_cutoff
    )


def ride_financial_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum bookings, net revenue and margin over each ride's ledger lines."""
    return _load_financial_totals(Study(spark, data_dir, settings))


def business_ride_enrichment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each business ride with its organisation, sales segment, billing account and financial totals."""
    study = Study(spark, data_dir, settings)
    read = study.population.read
    recent = study.population.recent
    # These three joins reuse the `ride_id` partitioning. The first also drops unconfirmed rides.
    rides = (
        study.population.valid_rides()
        .filter("is_business_ride")
        .join(
            attribution.get_billed_orgs(read("enterprise_rides"), settings.ride_cutoff),
            "ride_id",
        )
        .join(study.population.program_tags(), "ride_id", "left")
        .join(_load_financial_totals(study), "ride_id", "left")
    )
    segments = attribution.deduplicate_sales_segments(read("org_segments"))
    accounts = attribution.deduplicate_billing_accounts(read("program_users"))
    rides = lookup_join(
        rides, segments, "org_id", spread_by="ride_id", probe=recent("enterprise_rides")
    )
    rides = lookup_join(
        rides,
        accounts,
        PROGRAM_USER,
        spread_by="ride_id",
        probe=recent("program_rides"),
    )
    id_columns = ["ride_id", "rider_id", PROGRAM_USER, "org_id"]
    return rides.select(
        *id_columns, "sales_segment", "account_id", *attribution.AMOUNTS
    )


def ride_incremental_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fraction of each reported ride attributed to the launch. Weights are additive across dimensions."""
    weighted_rides = Study(spark, data_dir, settings).weighted_rides()
    return weighted_rides.select(
        "ride_id", "rider_id", "user_type", WEEK, "incremental_weight"
    )


def org_incremental_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return incremental rides per organisation, ranked within each sales segment."""
    study = Study(spark, data_dir, settings)
    segments = attribution.deduplicate_sales_segments(
        study.warehouse.read("org_segments")
    )
    return attribution.aggregate_rides_by_org(
        study.weighted_rides(), study.program_directory(), segments
    )


def incremental_financials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bookings, net revenue and margin of incremental rides per week and segment."""
    study = Study(spark, data_dir, settings)
    return attribution.compute_incremental_financials(
        study.weighted_rides(), _load_financial_totals(study)
    )


def incrementality_by_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute observed and incremental rides per home region, using a separate linear counterfactual for each."""
    study = Study(spark, data_dir, settings)
    predictions = linear.predict(
        study.regional_series(), BY_REGION_AND_TYPE, settings.launch
    )
    excess = compute_excess_activations(
        predictions, BY_REGION_AND_TYPE, settings.launch
    )
    return attribution.aggregate_rides_by_region(
        study.counted_rides(), study.home_regions(), study.lifts(), excess
    )
