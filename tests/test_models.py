"""Tests for model accuracy on holdout data and for data leakage into training."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, expr, when

from crewledger.plans.anomalies import score_records
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.plans.models import (
    FORECAST_MONTHS,
    predict_base_salary,
    forecast_location_payroll,
    predict_attrition_risk,
)
from crewledger.schemas import DEPARTMENTS_SCHEMA, EMPLOYEES_SCHEMA, SALARIES_SCHEMA
from crewledger.sources.raw import read_raw_tables
from tests.support import make_df, get_sample_dir


def to_indexed_pandas(df, *keys):
    return df.toArrow().to_pandas().set_index(list(keys)).sort_index()


def triple_salaries(salaries_df, condition):
    factor = when(expr(condition), 3).otherwise(1)
    return salaries_df.withColumn("base_salary", col("base_salary") * factor)


def test_salary_model_beats_median_baseline_without_holdout_leakage(spark):
    employees_df, salaries_df, departments_df = read_raw_tables(
        spark, get_sample_dir(), *EXPORTS
    )
    scored_pdf, perturbed_pdf = (
        to_indexed_pandas(
            predict_base_salary(employees_df, input_df, departments_df, EXPORT_DATE),
            "employee_id",
        )
        for input_df in (
            salaries_df,
            triple_salaries(salaries_df, "employee_id % 5 = 0"),
        )
    )
    actual = scored_pdf.base_salary.astype(float)

    def median_holdout_error(predicted):
        return ((predicted - actual).abs() / actual)[scored_pdf.held_out].median()

    training_median = actual[~scored_pdf.held_out].median()
    assert median_holdout_error(
        scored_pdf.predicted_salary
    ) <= 0.4 * median_holdout_error(training_median)
    assert list(perturbed_pdf.predicted_salary) == pytest.approx(
        list(scored_pdf.predicted_salary)
    )


def test_salary_model_learns_small_location_effect_at_high_cardinality():
    site_ids = range(1500)
    departments_df = make_df(
        DEPARTMENTS_SCHEMA,
        [(site_id, "Shop", f"Site {site_id}", 5) for site_id in site_ids],
    )
    employee_rows = [
        {"employee_id": id, "department_id": id // 5} for id in range(5 * len(site_ids))
    ]
    salary_rows = [
        (id, id, Decimal(4000 if id < 5 else 2000)) for id in range(len(employee_rows))
    ]
    scored_df = predict_base_salary(
        make_df(EMPLOYEES_SCHEMA, employee_rows),
        make_df(SALARIES_SCHEMA, salary_rows),
        departments_df,
        EXPORT_DATE,
    )
    predicted = to_indexed_pandas(
        scored_df.where("held_out"), "employee_id"
    ).predicted_salary
    assert list(predicted[[0, 5]]) == pytest.approx([4000, 2000], rel=0.1)


@pytest.mark.parametrize("scale, least_area", [("sf0.01", 0.6), ("sf0.1", 0.66)])
def test_attrition_model_meets_min_auc_and_is_calibrated(spark, scale, least_area):
    tables = read_raw_tables(
        spark, get_sample_dir(scale), "employee_snapshots", "departments"
    )
    scored_pdf = to_indexed_pandas(
        predict_attrition_risk(*tables).where("held_out"), "employee_id"
    )
    num_positives = scored_pdf.has_left.sum()
    num_negatives = (~scored_pdf.has_left).sum()
    mean_positive_rank = scored_pdf.leave_probability.rank()[scored_pdf.has_left].mean()
    assert (mean_positive_rank - (num_positives + 1) / 2) / num_negatives >= least_area
    assert scored_pdf.leave_probability.mean() == pytest.approx(
        scored_pdf.has_left.mean(), abs=0.05
    )


def test_holdout_labels_do_not_affect_attrition_probabilities(spark):
    snapshots_df, departments_df = read_raw_tables(
        spark, get_sample_dir(), "employee_snapshots", "departments"
    )
    holdout_attrition_df = snapshots_df.where(
        "employee_id % 5 != 0 OR snapshot_date < '2024-12-01'"
    )
    scored_pdf, perturbed_pdf = (
        to_indexed_pandas(
            predict_attrition_risk(input_df, departments_df), "employee_id"
        )
        for input_df in (snapshots_df, holdout_attrition_df)
    )
    assert perturbed_pdf.has_left.sum() > scored_pdf.has_left.sum()
    assert list(perturbed_pdf.leave_probability) == pytest.approx(
        list(scored_pdf.leave_probability)
    )


def test_payroll_forecast_beats_last_month_baseline_without_lookahead(spark):
    employees_df, salaries_df, departments_df = read_raw_tables(
        spark, get_sample_dir("sf0.1"), *EXPORTS
    )
    forecast_pdf, truncated_pdf = (
        to_indexed_pandas(
            forecast_location_payroll(
                employees_df, input_df, departments_df, FORECAST_MONTHS
            ),
            "location",
            "month_end",
        ).astype(float)
        for input_df in (
            salaries_df,
            salaries_df.where("trim(effective_date) < '2023-07'"),
        )
    )

    def total_absolute_error(predicted):
        return (predicted - forecast_pdf.actual_payroll).abs().sum()

    assert total_absolute_error(
        forecast_pdf.forecast_payroll
    ) <= 0.8 * total_absolute_error(truncated_pdf.actual_payroll)
    assert list(truncated_pdf.forecast_payroll) == list(forecast_pdf.forecast_payroll)


def test_data_entry_errors_score_higher_than_promotions_and_consistently_high_pay():
    # Synthetic errors: an annual amount, a percentage instead of a fraction, and a negative amount.
    errors = {(1, 3): (36_000, "0.05"), (2, 3): (3000, "5.00"), (3, 3): (-3000, "0.05")}
    promotions = {(4, month): (4500, "0.05") for month in range(4, 7)}
    high_pay = {(5, month): (36_000, "0.05") for month in range(1, 7)}
    baseline = {
        (id, month): (3000 + id, "0.05") for id in range(30) for month in range(1, 7)
    }
    salary_rows = [
        (
            10 * id + month,
            id,
            Decimal(amount),
            Decimal(bonus),
            "EUR",
            f"2023-0{month}-01",
        )
        for (id, month), (amount, bonus) in (
            baseline | errors | promotions | high_pay
        ).items()
    ]
    employees_df = make_df(
        EMPLOYEES_SCHEMA,
        [{"employee_id": id, "job_title": "Clerk"} for id in range(30)],
    )
    scored_df = score_records(
        employees_df,
        make_df(SALARIES_SCHEMA, salary_rows),
        make_df(DEPARTMENTS_SCHEMA, []),
    )
    *anomalies, top_inlier = scored_df.orderBy(desc("anomaly_score")).take(4)
    reasons = {row.salary_id: row.reason for row in anomalies}
    assert reasons == {13: "base_salary", 23: "bonus_pct", 33: "no_positive_salary"}
    assert anomalies[-1].anomaly_score > 10 * top_inlier.anomaly_score
