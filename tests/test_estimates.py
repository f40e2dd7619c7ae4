"""Test approximate counts against exact results and model predictions against held-out data."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from martloom.operators import effects
from martloom.plans.finance.queries import budget_actual_estimate
from martloom.plans.workforce import queries as workforce
from martloom.session import setting
from tests.messy import generate_messy_tables
from tests.support import to_multiset, make_df, run_reference_sql, write_tables


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_staff_is_within_five_percent(spark, data_dir):
    exact_rows = [
        tuple(row.values())
        for row in run_reference_sql(data_dir, "exact_distinct_staff").to_pylist()
    ]
    exact_counts = {row[:4]: row[4] for row in exact_rows}
    estimates = workforce.distinct_staff_approx(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in estimates) == to_multiset(exact_counts)
    assert all(
        abs(row[4] - exact_counts[row[:4]]) <= max(3, 0.05 * exact_counts[row[:4]])
        for row in estimates
    )


def least_squares(factors: pd.DataFrame, target: pd.Series) -> np.ndarray:
    design_matrix = pd.get_dummies(factors, dummy_na=True).to_numpy(float)
    return design_matrix @ np.linalg.lstsq(design_matrix, target.to_numpy(float))[0]


def test_least_squares_matches_numpy_for_correlated_high_cardinality_factors(spark):
    rng, rows = random.Random(1), []
    for family in [*range(2100), *range(2100), *range(0, 2100, 50)]:
        level = family // 70 + (rng.random() < 0.03)
        rows.append(
            (
                family or None,
                level,
                rng.choice(["x", "", None]),
                level / 9 + rng.random(),
            )
        )
    df = make_df(spark, "f int, g int, h string, y double", rows)
    fitted_pdf = (
        effects.with_least_squares_fit(df, "gfh", col("y"), "fit").toArrow().to_pandas()
    )
    expected = least_squares(fitted_pdf[["f", "g", "h"]].astype(object), fitted_pdf.y)
    np.testing.assert_allclose(fitted_pdf.fit, expected, atol=1e-9)


def test_single_factor_fit_equals_group_means(spark):
    df = make_df(spark, "f string, y double", [("a", 1.0), ("a", 2.0), (None, 7.0)])
    fitted_df = effects.with_least_squares_fit(df, ["f"], col("y"), "fit")
    assert to_multiset(fitted_df) == to_multiset(
        [("a", 1.0, 1.5), ("a", 2.0, 1.5), (None, 7.0, 7.0)]
    )


def test_median_ratios_are_robust_to_outliers(spark):
    rows = [
        ("odd", 1.0),
        ("odd", 1.2),
        ("odd", 1e30),
        (None, 0.5),
        (None, 1.5),
        (None, None),
    ]
    medians_df = effects.median_ratios(
        make_df(spark, "level string, ratio double", rows), "level", col("ratio")
    )
    assert to_multiset(medians_df) == to_multiset([("odd", 3, 1.2), (None, 2, 1.0)])


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_attrition_auc_meets_baseline_on_holdout_year(spark, large_dir):
    expected = run_reference_sql(large_dir, "attrition_outcomes").to_pandas()
    scores = (
        workforce.attrition_risk_model(spark, large_dir)
        .toArrow()
        .to_pandas()
        .merge(expected, how="outer")
    )
    assert len(scores) == len(expected) and scores.leave_probability.between(0, 1).all()
    assert scores.left_in_year.sum() >= 200
    baseline_auc = area_under_curve(scores.share_gone, scores.left_in_year)
    assert (
        area_under_curve(scores.leave_probability, scores.left_in_year)
        >= baseline_auc
        > 0.7
    )


def test_attrition_scores_recover_simulated_attrition_rates(spark, tmp_path):
    rng = random.Random(3)
    rates = {"CASUAL": 0.3, "PERMANENT": 0.03, None: 0.12}
    rows = []
    for i in range(4500):
        emp_type, hire_year = rng.choice(list(rates)), rng.randrange(2014, 2023)
        exit_year = next(
            (
                year
                for year in range(hire_year + 1, 2024)
                if rng.random() < rates[emp_type]
            ),
            None,
        )
        employee = {
            "employee_id": f"{emp_type} {i}",
            "employment_type": emp_type,
            "hire_date": date(hire_year, 12, 1),
        }
        rows.append(
            employee
            | {"employment_status": "Active", "load_ts": datetime(hire_year, 12, 1)}
        )
        if exit_year:
            rows.append(
                employee
                | {
                    "termination_date": date(exit_year, 6, 1),
                    "load_ts": datetime(exit_year, 6, 1),
                }
            )
    for name, hire_year in (("undated", None), ("future", date(2030, 1, 1))):
        rows.append(
            rows[0]
            | {"employee_id": name, "employment_type": name, "hire_date": hire_year}
        )
    scores = workforce.attrition_risk_model(
        spark, write_tables(tmp_path, {"employees_raw": rows})
    ).toPandas()
    means = scores.groupby(scores.pop("employee_id").str.split().str[0]).mean()
    for emp_type, rate in rates.items():
        assert list(means.loc[str(emp_type)]) == pytest.approx([rate, rate], rel=0.3)
    assert means.leave_probability[["undated", "future"]].between(0.03, 0.3).all()


def test_attrition_model_trains_on_old_terminations(spark, tmp_path):
    base_row = {
        "hire_date": date(2005, 3, 1),
        "employment_status": "Active",
        "load_ts": datetime(2016, 1, 1),
    }
    rows = [
        base_row | {"employee_id": f"{group}{i}", "employment_type": group}
        for group in "AB"
        for i in range(30)
    ]
    rows = [row | {"termination_date": date(2008, 5, 1)} for row in rows[:29]] + rows[
        29:
    ]
    scored_df = workforce.attrition_risk_model(
        spark, write_tables(tmp_path, {"employees_raw": rows})
    )
    scores = dict(scored_df.drop("left_in_year").collect())
    assert scores["A29"] > 0.5 > 0.2 > scores["B0"]


def test_all_employees_active_at_cutoff_are_scored(spark, messy_dir):
    expected = (
        run_reference_sql(messy_dir, "attrition_outcomes")
        .drop_columns("share_gone")
        .to_pylist()
    )
    scored_df = workforce.attrition_risk_model(spark, messy_dir).drop(
        "leave_probability"
    )
    assert to_multiset(scored_df) == to_multiset(row.values() for row in expected)


def test_attrition_scores_ignore_post_cutoff_rows_and_protected_attributes(
    spark, messy_dir, tmp_path
):
    # The replacement values are synthetic.
    protected_overrides = {
        "gender": "x",
        "ethnicity": "y",
        "date_of_birth": date(1970, 1, 1),
    }
    pre_cutoff_rows = [
        row | protected_overrides
        for row in generate_messy_tables(seed=1)["employees_raw"]
        if row["load_ts"] and row["load_ts"] < datetime(2023, 1, 1)
    ]
    scores = (
        workforce.attrition_risk_model(spark, messy_dir).drop("left_in_year").collect()
    )
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        rescored_df = workforce.attrition_risk_model(
            spark, write_tables(tmp_path, {"employees_raw": pre_cutoff_rows})
        )
        assert sorted(rescored_df.drop("left_in_year").collect()) == sorted(scores)
    assert scores and all(0 <= row.leave_probability <= 1 for row in scores)


def test_budget_estimates_outperform_category_median_baseline(spark, large_dir):
    items = (
        run_reference_sql(large_dir, "budget_items")
        .to_pandas()
        .astype({"budget_amount": float, "actual_amount": float})
    )
    accounts = (
        run_reference_sql(large_dir, "gl_accounts")
        .to_pandas()
        .dropna(subset="account_id")
        .set_index("account_id")
    )
    items = items[items.budget_amount.fillna(0) != 0].assign(
        category=lambda pdf: pdf.account_id.map(accounts.account_category).fillna("?"),
        ratio=lambda pdf: pdf.actual_amount / pdf.budget_amount,
    )
    medians = items[items.fiscal_year < 2024].groupby("category").ratio.median()
    estimates = (
        budget_actual_estimate(spark, large_dir)
        .select("budget_id", "estimated_actual")
        .toArrow()
        .to_pandas()
    )
    holdout = items[items.fiscal_year >= 2024].merge(
        estimates, how="outer", validate="1:1"
    )
    assert (
        len(holdout) == len(estimates)
        and np.isfinite(holdout.estimated_actual / holdout.budget_amount).all()
    )
    median_abs_error = (
        (holdout.estimated_actual / holdout.budget_amount - holdout.ratio)
        .abs()
        .median()
    )
    assert (
        median_abs_error
        < 0.8 * (holdout.category.map(medians) - holdout.ratio).abs().median()
    )


def test_budget_estimates_recover_simulated_effects_despite_outliers(spark, tmp_path):
    rng = random.Random(4)
    account_effects = {"A": 0.8, "B": 1.3, None: 1.0}
    quarter_effects = {1: 0.9, 2: 1.0, None: 1.2}
    items, expected = [], {}
    for i in range(3000):
        account = rng.choice(list(account_effects))
        quarter = rng.choice(list(quarter_effects))
        budget = rng.choice([1000, -50, 10**14])
        expected[str(i)] = budget * account_effects[account] * quarter_effects[quarter]
        actual = rng.choice(
            [round(Decimal(expected[str(i)]), 2)] * 20
            + [Decimal(0), Decimal(10**15), None]
        )
        amounts = {"budget_amount": Decimal(budget), "actual_amount": actual}
        period = {
            "fiscal_year": rng.choice([2021, 2022, 2023, 2024]),
            "fiscal_quarter": quarter,
        }
        items.append({"budget_id": str(i), "account_id": account} | amounts | period)
    accounts = [{"account_id": name, "account_category": name} for name in "AB"]
    input_dir = write_tables(
        tmp_path, {"budget_items_raw": items, "gl_accounts_raw": accounts}
    )
    estimates = {
        row.budget_id: row.estimated_actual
        for row in budget_actual_estimate(spark, input_dir).collect()
    }
    holdout_ids = [item["budget_id"] for item in items if item["fiscal_year"] == 2024]
    assert estimates == pytest.approx(
        {budget_id: expected[budget_id] for budget_id in holdout_ids}, rel=0.01
    )


@pytest.mark.parametrize("ratio", [150, 1.23456])
def test_budget_estimates_preserve_precision_on_low_noise_data(spark, tmp_path, ratio):
    rng, budget, items = random.Random(5), 10**7, []
    for i in range(900):
        actual = round(Decimal(budget * (ratio + rng.gauss(0, 1e-6))), 2)
        period = {"fiscal_year": 2022 + i % 3, "fiscal_quarter": i % 4}
        items.append(
            {
                "budget_id": str(i),
                "budget_amount": Decimal(budget),
                "actual_amount": actual,
            }
            | period
        )
    rows = budget_actual_estimate(
        spark, write_tables(tmp_path, {"budget_items_raw": items})
    ).collect()
    baseline = np.median(
        [float(item["actual_amount"]) for item in items if item["fiscal_year"] < 2024]
    )
    actuals, estimates = np.array(
        [(row.actual_amount, row.estimated_actual) for row in rows], float
    ).T
    assert np.median(abs(estimates - actuals)) <= 1.05 * np.median(
        abs(baseline - actuals)
    )


def test_budget_estimates_have_no_target_leakage(spark, messy_dir, tmp_path):
    tables = generate_messy_tables(seed=1)
    tables["budget_items_raw"] = [
        (
            row | {"actual_amount": Decimal(7)}
            if (row["fiscal_year"] or 9999) >= 2024
            else row
        )
        for row in tables["budget_items_raw"]
    ]
    original, altered = (
        budget_actual_estimate(spark, input_dir).drop("actual_amount").collect()
        for input_dir in (messy_dir, write_tables(tmp_path, tables))
    )
    assert original and set(original) == set(altered)
    assert all(math.isfinite(row.estimated_actual) for row in original)


@pytest.mark.parametrize(
    "query",
    [
        workforce.salary_benchmark_model,
        workforce.attrition_risk_model,
        budget_actual_estimate,
    ],
)
def test_hot_key_splitting_does_not_change_estimates(spark, messy_dir, request, query):
    expected = to_multiset(query(spark, messy_dir))
    request.getfixturevalue("as_if_huge")
    assert to_multiset(query(spark, messy_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        workforce.salary_benchmark_model,
        workforce.attrition_risk_model,
        workforce.distinct_staff_approx,
        budget_actual_estimate,
    ],
)
def test_empty_tables_produce_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
