"""Salary anomaly detection, with records ranked for review by the payroll team.

Scores are robust z-scores. Pay is compared on a log scale, so a 12x error is the same distance at
any pay level. To score high, a base salary must deviate from both the employee's own history and
their peer group: the first alone indicates a promotion, and the second alone a consistently high
earner.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
    year,
)

from crewledger.operators.joins import lookup_join
from crewledger.operators.ranks import rank_values
from crewledger.operators.sequences import Sequences, following, previous
from crewledger.plans.bronze import EXPORTS
from crewledger.plans.current_state import deduplicate_employees
from crewledger.plans.enrichment import with_department
from crewledger.plans.salary_types import PAY_TERMS, dated
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.scratch import materialize

RECORD_COLUMNS = ("salary_id", "employee_id", *PAY_TERMS)
# Peers are grouped by year and post (title and location); smaller groups fall back to year only.
MIN_PEERS = 10
# Lower bounds on the spread, so that uniform pay does not turn every small change into an outlier.
MIN_LOG_PAY_SPREAD = 0.1
MIN_BONUS_SPREAD = 0.05
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def _with_adjacent_pay(records_df: DataFrame) -> DataFrame:
    """Add the log pay of the employee's previous and next dated records as ``before`` and ``after``."""
    log_pay = when(col("effective_date").isNotNull(), col("log_pay"))
    date_window = Sequences.sliced(
        records_df, ["employee_id"], ["effective_date", "salary_id"]
    )
    return date_window.fold(
        records_df, before=previous(log_pay), after=following(log_pay)
    )


def _with_peer_quartiles(df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add ``peers``: log pay and bonus quartiles of the most specific group that is large enough."""
    quartiles = (
        percentile_approx(col(name).cast("double"), [0.25, 0.5, 0.75], 200).alias(name)
        for name in ("log_pay", "bonus_pct")
    )
    group_stats = when(count("log_pay") >= MIN_PEERS, struct(*quartiles))
    position_stats_df = records_df.groupBy("post", "year").agg(
        group_stats.alias("of_post")
    )
    year_stats_df = records_df.groupBy("year").agg(group_stats.alias("of_year"))
    peer_stats_df = (
        lookup_join(position_stats_df, year_stats_df, ["year"], nulls_match=True)
        .select("post", "year", coalesce("of_post", "of_year").alias("peers"))
        .withColumn("peer_median", F.round(exp(col("peers.log_pay")[1]), 2))
    )
    return lookup_join(
        df, materialize(peer_stats_df), ["post", "year"], nulls_match=True
    )


def _robust_z_score(value: Column, metric: str, min_spread: float) -> Column:
    q1, median, q3 = (col("peers")[metric][i] for i in range(3))
    return F.abs(value - median) / greatest((q3 - q1) / NORMAL_IQR, lit(min_spread))


def score_records(
    employees_df: DataFrame, salaries_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Return each distinct salary record with its anomaly scores and primary ``reason``."""
    enriched_df = with_department(deduplicate_employees(employees_df), departments_df)
    positions_df = enriched_df.select(
        "employee_id", xxhash64("job_title", "location").alias("post")
    )
    records_df = lookup_join(
        dated(salaries_df).select(*RECORD_COLUMNS).distinct(),
        positions_df,
        ["employee_id"],
    )
    records_df = materialize(
        records_df.withColumns(
            {"year": year("effective_date"), "log_pay": log("base_salary")}
        )
    )
    # A missing, zero or negative amount is scored as if it were one cent.
    log_pay = coalesce("log_pay", log(lit(0.01)))
    # Use the smaller difference, so that one bad record does not inflate its neighbours' scores.
    own_deviation = least(F.abs(log_pay - col("before")), F.abs(log_pay - col("after")))
    has_id_and_date = col("employee_id").isNotNull() & col("effective_date").isNotNull()
    scores = {
        "own_score": when(has_id_and_date, own_deviation / MIN_LOG_PAY_SPREAD),
        "peer_score": _robust_z_score(log_pay, "log_pay", MIN_LOG_PAY_SPREAD),
        "bonus_score": _robust_z_score(col("bonus_pct"), "bonus_pct", MIN_BONUS_SPREAD),
    }
    own_score, peer_score, bonus_score = map(col, scores)
    pay_score = coalesce(sqrt(own_score * peer_score), own_score, peer_score, lit(0.0))
    reason = (
        when(col("log_pay").isNull(), "no_positive_salary")
        .when(bonus_score > pay_score, "bonus_pct")
        .otherwise("base_salary")
    )
    return (
        _with_peer_quartiles(_with_adjacent_pay(records_df), records_df)
        .withColumns(scores)
        .select(
            *RECORD_COLUMNS,
            "peer_median",
            *scores,
            F.round(greatest(pay_score, bonus_score), 3).alias("anomaly_score"),
            reason.alias("reason"),
        )
    )


def salary_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all salary records by descending anomaly score, starting at 1; ties share a rank.

    ``reason`` identifies the likely problem, and ``peer_median`` gives the typical peer salary.
    """
    scored_df = materialize(score_records(*read_raw_tables(spark, data_dir, *EXPORTS)))
    rows_above = col("group_size") - col("below") - col("copies")
    ranks_df = rank_values(scored_df, [], "anomaly_score").select(
        "anomaly_score", (rows_above + 1).alias("anomaly_rank")
    )
    return lookup_join(scored_df, materialize(ranks_df), ["anomaly_score"])
