"""Test the autoregressive models against simulated series and iterative reference implementations."""

import math
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegain import Settings
from ridegain.errors import MissingTableError, ModelMismatchError
from ridegain.jobs.forecasts import export_forecasts
from ridegain.jobs.training import fit_models, train_and_score
from ridegain.models import autoregressive
from ridegain.models.summary import summarise
from ridegain.operators.activations import BY_TYPE
from ridegain.plans import counterfactuals
from tests.support import (
    assert_results_equal,
    run_reference_sql,
    create_df,
    rows,
    collect_sorted_tuples,
)

LAUNCH_DATE = date(2025, 8, 4)
SERIES_SCHEMA = "activation_type string, week date, managed bigint, organic bigint"
TRUE_PARAMS = {
    "PP": {"d": 0, "intercept": 300, "beta": 0.7, "ar": [0.5, -0.3]},
    "NP": {"d": 1, "intercept": 0, "beta": 0.4, "ar": [-0.5, -0.2, 0.1, 0.2]},
}


def simulate_series(activation_type, weeks_before, weeks_after=10):
    """Simulate a series from the activation type's true parameters, with noise of standard deviation 20."""
    params = TRUE_PARAMS[activation_type]
    rng = np.random.default_rng(3)
    length = weeks_before + weeks_after
    errors = [0.0] * 4
    for shock in rng.normal(0, 20, length):
        errors.append(
            shock
            + sum(a * e for a, e in zip(params["ar"], reversed(errors), strict=False))
        )
    organic = rng.integers(5_000, 6_000, length)
    managed = (
        params["intercept"]
        + params["beta"] * organic
        + (np.cumsum(errors[4:]) if params["d"] else errors[4:])
    )
    weeks = [
        LAUNCH_DATE + timedelta(weeks=step - weeks_before) for step in range(length)
    ]
    return [
        (activation_type, week, round(y), int(x))
        for week, y, x in zip(weeks, managed, organic, strict=True)
    ]


def group_rows(result, *by):
    return {
        key: list(group)
        for key, group in groupby(
            rows(result, *by, "week"), lambda r: tuple(r[c] for c in by)
        )
    }


def predict_iteratively(model, series, train_weeks):
    """Compute a reference prediction for each row by iterating over the series."""
    p = model["p"]
    d = model["d"]
    residuals = []
    predictions = []
    for step, row in enumerate(series):
        regression_term = model["intercept"] + model["beta"] * row["organic"]
        ar_term = None
        if step >= p + d:
            lagged = np.diff(residuals[-p - d :], d)[::-1]
            ar_term = d * residuals[-1] + sum(
                model[f"ar{lag + 1}"] * lagged[lag] for lag in range(p)
            )
        predictions.append(None if ar_term is None else regression_term + ar_term)
        residuals.append(
            row["managed"] - regression_term if step < train_weeks else ar_term
        )
    return predictions


def assert_optimal(model, train_rows):
    """Assert that refitting the regression or AR coefficients alone cannot reduce the MSE, and return the MSE."""
    p, d = model["p"], model["d"]

    def get_errors(**overrides):
        predictions = predict_iteratively(
            model | overrides, train_rows, len(train_rows)
        )
        return (
            np.array([row["managed"] for row in train_rows[p + d :]])
            - predictions[p + d :]
        )

    sigma2 = np.mean(get_errors() ** 2)
    for group in (["intercept", "beta"][d:], [f"ar{lag + 1}" for lag in range(p)]):
        # The errors are linear in each coefficient group, so unit finite differences give the exact Jacobian.
        jacobian = np.column_stack(
            [get_errors(**{name: model[name] + 1}) - get_errors() for name in group]
        ).round(9)
        refit_errors = (
            get_errors()
            - jacobian @ np.linalg.lstsq(jacobian, get_errors(), rcond=None)[0]
        )
        assert np.mean(refit_errors**2) >= sigma2 * (1 - 1e-4) - 1e-9
    return sigma2


@pytest.fixture(scope="module")
def long_series(spark):
    return create_df(
        spark,
        SERIES_SCHEMA,
        simulate_series("PP", 2_000) + simulate_series("NP", 2_000),
    )


@pytest.fixture(scope="module")
def sample_series(sample_dir):
    return group_rows(
        run_reference_sql("activation_matrix", sample_dir), "activation_type"
    )


def filter_pre_launch(series):
    return [row for row in series if row["week"] < LAUNCH_DATE]


def test_fit_recovers_true_coefficients_within_three_standard_errors(
    long_series, outputs
):
    summary = rows(
        summarise(
            long_series,
            fit_models(long_series, outputs, Settings()),
            BY_TYPE,
            LAUNCH_DATE,
        )
    )
    assert len(summary) == 11
    for row in summary:
        params = TRUE_PARAMS[row["activation_type"]]
        expected = (
            params
            | {"sigma2": 400}
            | {f"ar{lag + 1}": value for lag, value in enumerate(params["ar"])}
        )
        assert abs(row["estimate"] - expected[row["term"]]) < 3 * row["std_error"]
        assert (
            min(row["ljung_box_p"], row["jarque_bera_p"], row["variance_ratio_p"])
            > 0.01
        )
    (last_lag,) = (
        row for row in summary if (row["activation_type"], row["term"]) == ("PP", "ar2")
    )
    assert last_lag["std_error"] == pytest.approx(
        math.sqrt((1 - 0.3**2) / 2_000), rel=0.05
    )


def test_summary_statistics_match_training_errors(spark, sample_dir, with_sample_fact):
    summary = rows(
        counterfactuals.ar_model_summary(spark, sample_dir, with_sample_fact)
    )
    predictions = group_rows(
        counterfactuals.ar_model_predictions(spark, sample_dir, with_sample_fact),
        *BY_TYPE,
    )
    for row in summary:
        train_rows = filter_pre_launch(predictions[row["activation_type"],])
        errors = np.array(
            [week["error"] for week in train_rows if week["error"] is not None]
        )
        n = len(errors)
        dof = round(len(errors) / 3)
        centred = errors - errors.mean()
        densities = np.exp(-(errors**2) / (2 * np.mean(errors**2))) / np.sqrt(
            2 * np.pi * np.mean(errors**2)
        )
        assert row["log_likelihood"] == pytest.approx(np.log(densities).sum())
        assert row["aic"] == pytest.approx(
            2 * (row["p"] + 3 - row["d"]) - 2 * row["log_likelihood"]
        )
        autocorrelation = centred[1:] @ centred[:-1] / (centred @ centred)
        assert row["ljung_box_q"] == pytest.approx(
            n * (n + 2) * autocorrelation**2 / (n - 1)
        )
        ratios = np.random.default_rng(0).f(dof, dof, 200_000)
        simulated_p_value = np.mean(
            np.abs(np.log(ratios)) >= abs(math.log(row["variance_ratio"]))
        )
        assert row["variance_ratio_p"] == pytest.approx(simulated_p_value, abs=0.005)


def test_predictions_match_optimal_saved_models(
    spark, sample_dir, with_sample_fact, sample_series
):
    models = rows(
        counterfactuals.ar_model_fit(spark, sample_dir, with_sample_fact), *BY_TYPE
    )
    predictions = group_rows(
        counterfactuals.ar_model_predictions(spark, sample_dir, with_sample_fact),
        *BY_TYPE,
    )
    assert [(model["p"], model["d"], model["ar3"] is None) for model in models] == [
        (4, 1, False),
        (2, 0, True),
    ]
    assert models[0]["intercept"] == 0
    for model in models:
        series = sample_series[model["activation_type"],]
        assert model["sigma2"] == pytest.approx(
            assert_optimal(model, filter_pre_launch(series))
        )
        expected = predict_iteratively(model, series, model["train_weeks"])
        assert [
            row["predicted_managed"] for row in predictions[model["activation_type"],]
        ] == pytest.approx(expected)


def test_intervals_match_simulated_forecast_errors(
    spark, sample_dir, with_sample_fact, outputs
):
    intervals = group_rows(
        counterfactuals.counterfactual_intervals(spark, sample_dir, with_sample_fact),
        *BY_TYPE,
    )
    for model in rows(outputs.ar_models().read()):
        weeks = intervals[model["activation_type"],]
        paths = np.random.default_rng(0).normal(
            0, math.sqrt(model["sigma2"]), (len(weeks), 100_000)
        )
        for step in range(len(weeks)):
            paths[step] += sum(
                model[f"ar{lag}"] * paths[step - lag]
                for lag in range(1, min(step, model["p"]) + 1)
            )
        simulated_std = (paths.cumsum(axis=0) if model["d"] else paths).std(axis=1)
        assert [row["horizon"] for row in weeks] == list(range(1, len(weeks) + 1))
        assert [row["std_error"] for row in weeks] == pytest.approx(
            simulated_std, rel=0.01
        )
        assert weeks[0]["std_error"] == pytest.approx(math.sqrt(model["sigma2"]))
        for row in weeks:
            assert row["is_above"] == (
                row["managed"] > row["predicted_managed"] + 1.96 * row["std_error"]
            )


def test_order_selection_scores_each_order_on_holdout_weeks(
    spark, sample_dir, with_sample_fact, sample_series
):
    candidates = rows(
        counterfactuals.ar_order_selection(spark, sample_dir, with_sample_fact),
        *BY_TYPE,
        "holdout_rmse",
    )
    assert [model["is_best"] for model in candidates] == 2 * ([True] + [False] * 7)
    for model in candidates:
        history = filter_pre_launch(sample_series[model["activation_type"],])
        assert model["train_weeks"] == len(history) - 12
        assert_optimal(model, history[:-12])
        forecasts = predict_iteratively(model, history, len(history) - 12)[-12:]
        errors = np.array([row["managed"] for row in history[-12:]]) - forecasts
        assert model["holdout_rmse"] == pytest.approx(math.sqrt(np.mean(errors**2)))


def test_regional_models_are_optimal_even_for_sparse_series(spark, odd_dir, outputs):
    group_columns = ("home_region", "activation_type")
    all_series = group_rows(
        run_reference_sql("regional_activation_series", odd_dir), *group_columns
    )
    settings = Settings(output_dir=outputs.root)
    models = rows(counterfactuals.regional_ar_fit(spark, odd_dir, settings))
    saved_version = outputs.regional_ar_models().version()
    forecasts = group_rows(
        counterfactuals.regional_ar_forecasts(spark, odd_dir, settings), *group_columns
    )
    assert outputs.regional_ar_models().version() == saved_version
    assert len(models) == sum(
        bool(filter_pre_launch(series)) for series in all_series.values()
    )
    assert {model["is_fitted"] for model in models} == {True, False}
    for model in models:
        key = model["home_region"], model["activation_type"]
        train_rows = filter_pre_launch(all_series[key])
        has_variance = all(
            len({row[column] for row in train_rows}) > 1
            for column in ("managed", "organic")
        )
        assert model["is_fitted"] == (len(train_rows) >= 20 and has_variance)
        if model["is_fitted"]:
            model |= {
                "p": len(TRUE_PARAMS[key[1]]["ar"]),
                "d": TRUE_PARAMS[key[1]]["d"],
            }
            assert model["sigma2"] == pytest.approx(assert_optimal(model, train_rows))
            expected = predict_iteratively(model, all_series[key], len(train_rows))[
                len(train_rows) :
            ]
            assert [
                row["predicted_managed"] for row in forecasts[key]
            ] == pytest.approx(expected)


def test_training_scores_both_models(spark, sample_dir, with_sample_fact, outputs):
    scores = counterfactuals.activation_model_training(
        spark, sample_dir, with_sample_fact
    )
    assert_results_equal(
        scores.filter("model = 'linear'").drop("model"),
        run_reference_sql("linear_model_metrics", sample_dir),
    )
    train_mse = collect_sorted_tuples(
        scores.filter("model = 'ar' AND phase = 'train'"), "activation_type", "mse"
    )
    assert dict(train_mse) == pytest.approx(
        dict(
            collect_sorted_tuples(
                outputs.ar_models().read(), "activation_type", "sigma2"
            )
        )
    )


def test_model_failing_round_trip_validation_is_not_published(
    spark, outputs, monkeypatch
):
    original_fit = autoregressive.fit
    monkeypatch.setattr(
        autoregressive,
        "fit",
        lambda *args: original_fit(*args).withColumn("beta", F.round("beta", 2)),
    )
    with pytest.raises(ModelMismatchError):
        train_and_score(
            create_df(spark, SERIES_SCHEMA, simulate_series("PP", 40)),
            outputs,
            Settings(),
        )
    assert not outputs.ar_models().exists()


def test_non_convergence_is_flagged_and_logged(spark, outputs, monkeypatch, caplog):
    series = create_df(spark, SERIES_SCHEMA, simulate_series("PP", 40))
    assert collect_sorted_tuples(
        fit_models(series, outputs, Settings()), "converged"
    ) == [(True,)]
    monkeypatch.setattr("ridegain.models.estimation.MAX_SWEEPS", 1)
    assert collect_sorted_tuples(
        fit_models(series, outputs, Settings()), "converged"
    ) == [(False,)]
    assert caplog.text.count("1 fits did not converge, such as PP") == 1


def test_short_or_constant_series_have_null_coefficients_and_forecasts(spark, outputs):
    constant_rows = [
        (activation_type, week, managed, 5)
        for activation_type, week, managed, _ in simulate_series("PP", 40)
    ]
    series = create_df(spark, SERIES_SCHEMA, simulate_series("NP", 19) + constant_rows)
    assert collect_sorted_tuples(
        fit_models(series, outputs, Settings()), "train_weeks", "beta", "sigma2"
    ) == [
        (19, None, None),
        (40, None, None),
    ]
    forecasts = export_forecasts(series, outputs, Settings())
    assert (
        collect_sorted_tuples(
            forecasts, "predicted_managed", "addl_activations", "perc_addl_activations"
        )
        == [(None,) * 3] * 20
    )


def test_forecasts_ignore_post_launch_managed_counts(spark, outputs):
    series = create_df(spark, SERIES_SCHEMA, simulate_series("NP", 40))
    models = fit_models(series, outputs, Settings())
    perturbed = series.withColumn(
        "managed",
        F.col("managed") + F.when(F.col("week") >= LAUNCH_DATE, 999).otherwise(0),
    )
    first, second = (
        autoregressive.predict(df, models, BY_TYPE, LAUNCH_DATE)
        for df in (series, perturbed)
    )
    assert collect_sorted_tuples(
        first, "week", "predicted_managed"
    ) == collect_sorted_tuples(second, "week", "predicted_managed")


def test_export_rejects_missing_models_and_mismatched_training_weeks(spark, outputs):
    weeks = simulate_series("PP", 40)
    with pytest.raises(MissingTableError):
        export_forecasts(create_df(spark, SERIES_SCHEMA, weeks), outputs, Settings())
    fit_models(create_df(spark, SERIES_SCHEMA, weeks[1:]), outputs, Settings())
    same_length_and_end = weeks[:1] + weeks[2:]
    with pytest.raises(ModelMismatchError, match="PP"):
        export_forecasts(
            create_df(spark, SERIES_SCHEMA, same_length_and_end), outputs, Settings()
        )
    assert not outputs.forecasts().exists()
    assert export_forecasts(
        create_df(spark, SERIES_SCHEMA, weeks[1:40]), outputs, Settings()
    ).isEmpty()
