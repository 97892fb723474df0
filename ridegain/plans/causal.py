"""Independent causal estimates of the launch effect, comparing managed and organic riders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegain.causal import (
    bootstrap,
    differences,
    matching,
    panel,
    propensity,
    rider_model,
    synthetic_control,
)
from ridegain.operators.joins import lookup_join
from ridegain.operators.programs import PROGRAM_USER
from ridegain.settings import DEFAULTS, Settings
from ridegain.sources.scratch import stage
from ridegain.study import Study


def rider_week_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a balanced panel with one row per established rider and week around launch, including zero-ride weeks."""
    return panel.build_balanced_panel(
        Study(spark, data_dir, settings).panel_rides(), settings
    ).drop("pre_rides")


def launch_difference_in_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the launch effect on weekly rides by difference-in-differences between managed and organic riders."""
    changes = differences.compute_rider_changes(
        Study(spark, data_dir, settings).panel_totals()
    )
    return differences.difference_in_differences(changes, settings)


def org_clustered_launch_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate difference-in-differences with standard errors clustered by organisation, the rewards enrolment unit."""
    study = Study(spark, data_dir, settings)
    totals = study.panel_totals(F.min(f"most_used_{PROGRAM_USER}").alias(PROGRAM_USER))
    changes = stage(
        differences.compute_rider_changes(totals, "rider_id", PROGRAM_USER),
        "rider-changes",
    )
    orgs = study.program_directory().select(PROGRAM_USER, "org_id")
    return differences.clustered_difference(
        lookup_join(changes, orgs, PROGRAM_USER, spread_by="rider_id"), settings
    )


def launch_event_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the weekly difference between managed and organic riders to check for parallel trends."""
    rider_weeks = panel.build_balanced_panel(
        Study(spark, data_dir, settings).panel_rides(), settings
    )
    return differences.event_study(rider_weeks, settings)


def bootstrap_launch_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a confidence interval for the difference-in-differences, since heavy riders make it non-normal."""
    changes = differences.compute_rider_changes(
        Study(spark, data_dir, settings).panel_totals()
    )
    return bootstrap.bootstrap_effect(changes, settings)


def matched_rider_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each managed rider's incremental rides by matching to the nearest organic riders in their region."""
    study = Study(spark, data_dir, settings)
    return matching.estimate_matched_effects(study.panel_totals(), study.home_regions())


def managed_propensity_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each rider's propensity to be managed, and weights that balance organic against managed riders."""
    scored_riders = propensity.with_propensity(
        Study(spark, data_dir, settings).panel_totals(), settings
    )
    return scored_riders.select("rider_id", "arm", "propensity", "control_weight")


def propensity_weighted_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate difference-in-differences with propensity-weighted organic riders as the control group."""
    scored_riders = propensity.with_propensity(
        Study(spark, data_dir, settings).panel_totals(), settings
    )
    return differences.weighted_difference(
        differences.compute_rider_changes(scored_riders, "control_weight"), settings
    )


def synthetic_control_rides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare weekly managed rides with a synthetic control of regional organic riders, and save the donor weights."""
    study = Study(spark, data_dir, settings)
    series = stage(
        synthetic_control.build_arm_series(
            study.panel_rides(), study.home_regions(), settings
        ),
        "arm-series",
    )
    weights = study.outputs.donor_weights().replace(
        synthetic_control.donor_weights(series, settings)
    )
    return synthetic_control.build_synthetic_control(series, weights, settings)


def rider_counterfactual_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each rider's business rides without rewards, using a model trained on organic riders."""
    return rider_model.predict_rides(
        Study(spark, data_dir, settings).panel_rides(), settings
    )
