"""Salary, attrition and payroll forecasting models, fitted on Spark over the whole workforce."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    sequence,
    split,
    trim,
    when,
    zeroifnull,
)

from crewledger.functions.text import read_date
from crewledger.functions.times import DAYS_PER_YEAR
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.current_state import deduplicate_employees
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.plans.enrichment import current_pay, with_department
from crewledger.plans.pay_history import Months, compute_month_end_payroll
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.scratch import materialize

# One in N employees is held out for evaluation: scored, but excluded from training.
HOLDOUT_MODULUS = 5
# Number of hash buckets for job title tokens, employment type and location.
NUM_HASH_FEATURES = 1 << 16
# Tenure in years at which the seniority feature, which rises from 0 towards 1, equals 0.5.
MID_CAREER_YEARS = 30
TENURE_FEATURES = ("seniority", "log_years", "undated")
ROWS_PER_SOLVER_TASK = 1_000_000

FORECAST_MONTHS = Months(date(2023, 7, 1), 6)
DRIFT_YEARS = 2


def add_features(df: DataFrame, as_of_date: date) -> DataFrame:
    """Add the holdout flag and features for job title, employment type, location and tenure.

    Titles are tokenized, so an unseen "Lead Buyer" shares features with other leads and buyers.
    """
    title_tokens = array_remove(split(lower("job_title"), r"[^\p{L}\p{N}]+"), "")
    category_tokens = (
        concat_ws("=", lit(name), lower(trim(name)))
        for name in ("employment_type", "location")
    )
    tenure_years = datediff(lit(as_of_date), read_date("hire_date")) / DAYS_PER_YEAR
    rounded_tenure = greatest(F.round(4 * tenure_years) / 4, lit(0.0))
    return df.withColumns(
        {
            "held_out": col("employee_id") % HOLDOUT_MODULUS == 0,
            "traits": concat(coalesce(title_tokens, array()), array(*category_tokens)),
            "seniority": rounded_tenure / (rounded_tenure + MID_CAREER_YEARS),
            "log_years": log1p(rounded_tenure),
            "undated": tenure_years.isNull().cast("double"),
        }
    ).drop("full_name", "email", "job_title", "department_name")


def fit_and_score(df: DataFrame, label: Column, penalty: float) -> DataFrame:
    """Fit a ridge regression on the training split and add a ``prediction`` to every row.

    Boolean labels use logistic regression, which predicts the probability of the positive class.
    ``penalty`` is the L2 strength relative to the summed loss, so its effect shrinks as the training
    set grows. If the training label is constant, that value is predicted for every row. If there
    are no training labels, the prediction is null.
    """
    is_classification = df.select(label).dtypes[0][1] == "boolean"
    df = materialize(df.withColumn("label", label.cast("double")))
    train_df = df.filter(~col("held_out"))
    train_count, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return df.withColumn("prediction", lit(min_label).cast("double"))
    # Collapse rows with identical features into weighted rows, sorted so that refits are reproducible.
    group_keys = ["traits", *TENURE_FEATURES, *(["label"] if is_classification else [])]
    weighted_df = (
        train_df.groupBy(*group_keys)
        .agg(avg("label").alias("mean"), count("*").alias("weight"))
        .repartition(train_count // ROWS_PER_SOLVER_TASK + 1, *group_keys)
        .sortWithinPartitions(*group_keys)
    )
    weighted_df = materialize(
        _encode_features(weighted_df).select("features", "mean", "weight")
    )
    params = {
        "labelCol": "mean",
        "weightCol": "weight",
        "regParam": penalty / train_count,
    }
    if not is_classification:
        return (
            LinearRegression(**params).fit(weighted_df).transform(_encode_features(df))
        )
    model = LogisticRegression(**params, standardization=False).fit(weighted_df)
    scored = model.transform(_encode_features(df))
    return scored.withColumn("prediction", vector_to_array(col("probability"))[1])


def _encode_features(df: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector of the hashed ``traits`` followed by the tenure features."""
    hasher = HashingTF(
        inputCol="traits", outputCol="flags", binary=True, numFeatures=NUM_HASH_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=["flags", *TENURE_FEATURES], outputCol="features"
    )
    # Clear the assembler's per-feature column metadata, which would otherwise be sent to every task.
    return assembler.transform(hasher.transform(df)).withMetadata("features", {})


def predict_base_salary(
    employees: DataFrame, salaries: DataFrame, departments: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each employee's actual and predicted base salary.

    The model is fitted on log salary, so feature effects are multiplicative.
    """
    pay = (
        current_pay(salaries)
        .filter(col("base_salary") > 0)
        .select("employee_id", "base_salary")
    )
    employee_pay = with_department(
        deduplicate_employees(employees).join(pay, "employee_id"), departments
    )
    scored = fit_and_score(
        add_features(employee_pay, as_of_date), log("base_salary"), penalty=0.3
    )
    predicted = exp(zeroifnull("prediction")).alias("predicted_salary")
    return scored.select("employee_id", "held_out", "base_salary", predicted)


def predict_attrition_risk(snapshots: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the attrition label and predicted probability for each employee in the first snapshot.

    An employee is considered to have left if they are absent from the last snapshot.
    """
    snapshot_date = col("snapshot_date")
    first_date, last_date = snapshots.agg(
        F.min(snapshot_date), F.max(snapshot_date)
    ).first()
    last_snapshot = (
        snapshots.filter(snapshot_date == lit(last_date))
        .select("employee_id", snapshot_date)
        .distinct()
    )
    first_snapshot = deduplicate_employees(
        snapshots.filter(snapshot_date == lit(first_date))
    )
    cohort = first_snapshot.join(last_snapshot, "employee_id", "left").withColumn(
        "has_left", snapshot_date.isNull()
    )
    cohort = add_features(with_department(cohort, departments), first_date)
    scored = fit_and_score(cohort, col("has_left"), penalty=8.0)
    probability = coalesce("prediction", lit(0.5)).alias("leave_probability")
    return scored.select("employee_id", "held_out", "has_left", probability)


def forecast_location_payroll(
    employees: DataFrame, salaries: DataFrame, departments: DataFrame, horizon: Months
) -> DataFrame:
    """Return actual and forecast base payroll for each location and month in the horizon.

    The drift method extrapolates the last payroll before the horizon by its mean monthly change
    over the preceding years. Whole years are used so that seasonal raises do not bias the slope.
    """
    last_observed_month = 12 * DRIFT_YEARS
    months = horizon.extended_back(last_observed_month + 1)
    employee_locations = with_department(
        deduplicate_employees(employees), departments
    ).dropna(subset="location")
    employee_locations = materialize(
        employee_locations.select("employee_id", "location")
    )
    monthly_payroll = compute_month_end_payroll(
        employee_locations, salaries, "location", col("base_salary"), months
    )
    month = col("month")
    actual = zeroifnull("total_payroll")
    month_indices = explode(sequence(lit(0), lit(months.count - 1)))
    series = (
        employee_locations.select("location")
        .distinct()
        .withColumn("month", month_indices)
        .join(monthly_payroll, ["location", "month"], "left")
    )

    def get_payroll_at(month_index: int) -> Column:
        location_window = Window.partitionBy("location")
        return (
            F.max(when(month == month_index, actual))
            .over(location_window)
            .cast("double")
        )

    drift = (
        get_payroll_at(last_observed_month) - get_payroll_at(0)
    ) / last_observed_month
    forecast = get_payroll_at(last_observed_month) + drift * (
        month - last_observed_month
    )
    return (
        series.withColumns({"actual_payroll": actual, "forecast_payroll": forecast})
        .filter(month > last_observed_month)
        .withColumn("month_end", months.end_of(month))
        .select("location", "month_end", "actual_payroll", "forecast_payroll")
    )


def pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict base salary from job title, employment type, location and hire date.

    The prediction is a benchmark for pay reviews. Rows flagged ``held_out`` are excluded from
    training, so they measure out-of-sample error.
    """
    return predict_base_salary(*read_raw_tables(spark, data_dir, *EXPORTS), EXPORT_DATE)


def attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee's probability of leaving, trained on attrition between snapshots.

    Features are job title, employment type, location and tenure as of the first snapshot. Rows
    flagged ``held_out`` are excluded from training, so they can be used to evaluate ranking quality.
    """
    return predict_attrition_risk(
        *read_raw_tables(spark, data_dir, "employee_snapshots", "departments")
    )


def payroll_forecast(
    spark: SparkSession, data_dir: str, horizon: Months = FORECAST_MONTHS
) -> DataFrame:
    """Forecast each location's base payroll six months ahead and return it with the actuals.

    The forecast uses only months before the horizon, so the backtest has no look-ahead bias.
    """
    return forecast_location_payroll(
        *read_raw_tables(spark, data_dir, *EXPORTS), horizon
    )
