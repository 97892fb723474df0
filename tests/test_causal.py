"""Test the causal estimators against analytic results, optimality conditions and holdout data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.causal import bootstrap, propensity, rider_model, synthetic_control
from ridegain.plans import causal
from ridegain.study import Study
from tests.support import (
    run_reference_sql,
    create_df,
    rows,
    session_options,
    collect_sorted_tuples,
)

CHANGE_SCHEMA = "arm string, business bigint, personal bigint, total bigint"
ARM_SERIES_SCHEMA = (
    "arm string, home_region string, rides array<bigint>, pre_mean double"
)


@pytest.fixture(params=["sample", "odd"])
def case(request, spark):
    """Return query arguments for the sample dataset with its stored fact table, or for the edge-case dataset."""
    if request.param == "sample":
        return (
            spark,
            request.getfixturevalue("sample_dir"),
            request.getfixturevalue("with_sample_fact"),
        )
    return (
        spark,
        request.getfixturevalue("odd_dir"),
        Settings(output_dir=request.getfixturevalue("outputs").root),
    )


def test_panel_rejects_incomplete_ride_history(spark, sample_dir, with_sample_fact):
    with pytest.raises(ValueError, match="22 weeks"):
        causal.rider_week_panel(
            spark, sample_dir, replace(with_sample_fact, run_date=date(2025, 12, 31))
        )


def test_bootstrap_matches_analytic_standard_error(case):
    analytic_rows = rows(
        run_reference_sql("launch_difference_in_differences", case[1]), "outcome"
    )
    for row, analytic in zip(
        rows(causal.bootstrap_launch_effect(*case), "outcome"),
        analytic_rows,
        strict=True,
    ):
        effect = analytic["effect"]
        std_error = analytic["std_error"]
        assert (row["effect"], row["replicates"]) == (pytest.approx(effect), 500)
        assert row["std_error"] == pytest.approx(std_error, rel=0.12)
        assert row["ci_low"] == pytest.approx(effect - 1.96 * std_error, abs=std_error)
        assert row["ci_high"] == pytest.approx(effect + 1.96 * std_error, abs=std_error)


def test_bootstrap_is_independent_of_row_order_and_partitioning(spark):
    changes = np.random.default_rng(0).integers(-9, 9, (400, 2)).tolist()
    riders = [
        ("managed" if rider < 200 else "organic", b, p, b + p)
        for rider, (b, p) in enumerate(changes)
    ]
    expected = collect_sorted_tuples(
        bootstrap.bootstrap_effect(create_df(spark, CHANGE_SCHEMA, riders), Settings())
    )
    with session_options(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        reordered = create_df(spark, CHANGE_SCHEMA, riders[::-1]).repartition(5)
        assert (
            collect_sorted_tuples(bootstrap.bootstrap_effect(reordered, Settings()))
            == expected
        )


def test_bootstrap_standard_error_and_ci_are_null_for_single_rider_arm(spark):
    riders = [("managed", 44, 0, 44), ("organic", 0, 0, 0), ("organic", 44, 0, 44)]
    result = collect_sorted_tuples(
        bootstrap.bootstrap_effect(create_df(spark, CHANGE_SCHEMA, riders), Settings())
    )
    assert result[0] == ("business", 1.0, 500, None, None, None)


def test_propensities_minimise_penalised_loss(case):
    scores = (
        causal.managed_propensity_scores(*case)
        .toArrow()
        .to_pandas()
        .set_index("rider_id")
        .sort_index()
    )
    panel = run_reference_sql("rider_week_panel", case[1]).to_pandas()
    pre_launch = (
        panel[panel.relative_week < 0]
        .groupby("rider_id")[["business_rides", "personal_rides"]]
        .sum()
    )
    activated_at = dict(
        collect_sorted_tuples(run_reference_sql("rider_first_activation", case[1]))
    )
    tenure_years = [
        (date(2025, 8, 4) - activated_at[rider].date()).days / 365
        for rider in pre_launch.index
    ]
    features = np.column_stack(
        [np.ones(len(pre_launch)), np.log1p(pre_launch), tenure_years]
    )

    assert list(scores.index) == list(pre_launch.index)
    odds = (scores.propensity / (1 - scores.propensity)).to_numpy()
    is_managed = scores.arm == "managed"
    coefficients = np.linalg.lstsq(features, np.log(odds), rcond=None)[0]
    assert features @ coefficients == pytest.approx(np.log(odds))
    gradient = features.T @ (scores.propensity - is_managed) + coefficients * [
        0,
        1,
        1,
        1,
    ]
    assert np.abs(gradient).max() < 1e-7
    assert scores.control_weight.to_numpy() == pytest.approx(
        np.where(is_managed, 1, odds)
    )


def test_weighted_effect_applies_control_weights(case):
    scores = (
        causal.managed_propensity_scores(*case)
        .toArrow()
        .to_pandas()
        .set_index("rider_id")
    )
    panel = (
        run_reference_sql("rider_week_panel", case[1])
        .to_pandas()
        .eval("total_rides = business_rides + personal_rides")
    )
    weights = scores.control_weight[scores.arm == "organic"]
    for row in rows(causal.propensity_weighted_effect(*case)):
        means = panel.groupby([panel.relative_week >= 0, "rider_id"])[
            f"{row['outcome']}_rides"
        ].mean()
        change = means[True] - means[False]
        expected = change.drop(weights.index).mean() - np.average(
            change[weights.index], weights=weights
        )
        assert row["effect"] == pytest.approx(expected)
        assert row["effective_controls"] == pytest.approx(
            weights.sum() ** 2 / (weights**2).sum()
        )


def test_propensities_handle_separable_and_empty_arms(
    spark, sample_dir, with_sample_fact
):
    totals = Study(spark, sample_dir, with_sample_fact).panel_totals()
    separable = totals.withColumn(
        "arm", F.when(F.col("pre_rides") > 25, "managed").otherwise("organic")
    )
    scores = rows(propensity.with_propensity(separable, Settings()))
    assert sum(row["propensity"] for row in scores) == pytest.approx(
        sum(row["arm"] == "managed" for row in scores)
    )
    single_arm_scores = propensity.with_propensity(
        totals.where("arm = 'managed'"), Settings()
    )
    assert set(
        collect_sorted_tuples(single_arm_scores, "propensity", "control_weight")
    ) == {(None, None)}


def assert_optimal_weights(weights, donors, target):
    """Assert the KKT conditions on the simplex: only donors with the minimum gradient have positive weight."""
    gradient = (
        donors[:, :22] @ (weights @ donors[:, :22] - target[:22]) + 0.01 * weights
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert gradient[weights > 0] == pytest.approx(gradient.min(), abs=1e-8)


def test_synthetic_control_uses_optimal_donor_weights(case, outputs):
    result = rows(causal.synthetic_control_rides(*case), "relative_week")
    panel = run_reference_sql("rider_week_panel", case[1]).to_pandas()
    target = (
        panel[panel.arm == "managed"]
        .groupby("relative_week")
        .business_rides.sum()
        .to_numpy()
    )
    organic = panel[panel.arm == "organic"].merge(
        run_reference_sql("home_regions", case[1]).to_pandas()
    )
    donors = organic.pivot_table(
        "business_rides", "home_region", "relative_week", "sum"
    )
    means = donors.iloc[:, :22].mean(axis=1)
    donors = donors.div(means, axis=0)[means > 0]
    stored_weights = dict(collect_sorted_tuples(outputs.donor_weights().read()))
    weights = np.array([stored_weights.pop(region) for region in donors.index])

    assert not stored_weights
    assert_optimal_weights(weights, donors.to_numpy(), target / target[:22].mean())
    assert [row["managed_rides"] for row in result] == list(target)
    assert [row["synthetic_rides"] for row in result] == pytest.approx(
        weights @ donors.to_numpy() * target[:22].mean()
    )


@pytest.mark.parametrize("regions", [1, 3, 40, 2_000])
def test_donor_weights_are_optimal_across_pool_sizes(spark, regions):
    counts = np.random.default_rng(regions).poisson(3, (regions + 1, 44))
    means = counts[:, :22].mean(axis=1)
    series = [
        ("organic", f"{region:04d}", counts[region].tolist(), means[region])
        for region in range(regions)
    ]
    series = create_df(
        spark,
        ARM_SERIES_SCHEMA,
        [*series, ("managed", None, counts[-1].tolist(), means[-1])],
    )
    weights = collect_sorted_tuples(
        synthetic_control.donor_weights(series.coalesce(2), Settings())
    )
    scaled = counts / means[:, None]
    assert_optimal_weights(
        np.array([weight for _, weight in weights]), scaled[:-1], scaled[-1]
    )


def test_synthetic_control_is_null_without_eligible_donors(spark):
    series = [
        ("managed", None, [2] * 44, 2.0),
        ("organic", None, [1] * 44, 1.0),
        ("organic", "north", [0] * 44, 0.0),
    ]
    series = create_df(spark, ARM_SERIES_SCHEMA, series)
    result = synthetic_control.build_synthetic_control(
        series, synthetic_control.donor_weights(series, Settings()), Settings()
    )
    assert collect_sorted_tuples(result) == [(week, 2, None) for week in range(-22, 22)]


def test_rider_model_is_accurate_on_holdout_riders(spark, sample_dir, with_sample_fact):
    riders = (
        causal.rider_counterfactual_model(spark, sample_dir, with_sample_fact)
        .toArrow()
        .to_pandas()
    )
    organic = riders[riders.arm == "organic"]
    assert (riders.predicted_rides >= 0).all() and riders[
        riders.arm == "managed"
    ].fold.isna().all()
    assert set(organic.fold) == set(range(5))
    assert organic.predicted_rides.sum() == pytest.approx(
        organic.post_rides.sum(), rel=0.05
    )
    baseline = organic.groupby(organic.pre_rides.clip(upper=10)).post_rides.transform(
        "mean"
    )
    mae, baseline_mae = (
        (organic.post_rides - y_pred).abs().mean()
        for y_pred in (organic.predicted_rides, baseline)
    )
    assert mae <= 1.05 * baseline_mae


def test_rider_model_extrapolates_to_high_volume_outlier(
    spark, sample_dir, with_sample_fact
):
    rides = Study(spark, sample_dir, with_sample_fact).panel_rides()
    # Simulate a high-volume account, such as a travel desk, by copying every ride to one rider ID.
    outlier_rides = rides.withColumns({"rider_id": F.lit(-1), "arm": F.lit("organic")})
    (predicted,) = rows(
        rider_model.predict_rides(rides.unionByName(outlier_rides), Settings()).where(
            "rider_id = -1"
        )
    )
    assert predicted["predicted_rides"] == pytest.approx(
        predicted["post_rides"], rel=0.1
    )


def test_rider_model_has_no_leakage_from_holdout_fold_or_managed_outcomes(
    spark, sample_dir, with_sample_fact
):
    rides = Study(spark, sample_dir, with_sample_fact).panel_rides()
    before = rider_model.predict_rides(rides, Settings())
    holdout_riders = before.where("fold = 0 OR arm = 'managed'").select("rider_id")
    perturbed_rides = rides.unionByName(
        rides.where("relative_week >= 0").join(holdout_riders, "rider_id")
    )
    after = rider_model.predict_rides(perturbed_rides, Settings())

    def get_fold_predictions(result, fold):
        return dict(
            collect_sorted_tuples(
                result.where(F.col("fold") == fold), "rider_id", "predicted_rides"
            )
        )

    assert get_fold_predictions(after, 0) == pytest.approx(
        get_fold_predictions(before, 0)
    )
    assert get_fold_predictions(after, 1) != pytest.approx(
        get_fold_predictions(before, 1)
    )
    managed_only = rider_model.predict_rides(rides.where("arm = 'managed'"), Settings())
    assert set(collect_sorted_tuples(managed_only, "predicted_rides")) == {(None,)}
