"""Reports on current pay. Amounts are summed without currency conversion."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from crewledger.functions.pay import currency_code, rounded_mean_sql, total
from crewledger.operators.joins import lookup_join
from crewledger.operators.ranks import median_of_ranked, rank_values
from crewledger.plans.bronze import EMPLOYMENT_TYPES, EXPORTS
from crewledger.plans.defaults import EXPORT_DATE
from crewledger.plans.enrichment import PAY_COLUMN, enrich, with_department, with_pay
from crewledger.sources.raw import read_raw_tables
from crewledger.sources.scratch import materialize

# Inclusive lower bound of each tenure band, in years of service.
TENURE_BANDS = {"under_1": 0, "1_to_5": 1, "5_to_10": 5, "10_plus": 10}


def roll_up_payroll(employee_pay: DataFrame, departments: DataFrame) -> DataFrame:
    """Roll up payroll and employment type counts at department, location and company level.

    Employees are aggregated once, by department; the higher levels sum those subtotals.
    """
    employment_type = col("employment_type")
    counts = {
        "employee_count": F.count("*"),
        **{
            f"{name}_count": count_if(employment_type == name)
            for name in EMPLOYMENT_TYPES
        },
        "other_count": count_if(
            employment_type.isNull() | ~employment_type.isin(*EMPLOYMENT_TYPES)
        ),
    }
    per_department = employee_pay.groupBy("department_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum(PAY_COLUMN).alias("payroll"),
    )
    with_location = with_department(per_department, departments)
    sums = [
        *(zeroifnull(F.sum(name)).alias(name) for name in counts),
        total("payroll").alias("total_payroll"),
    ]
    grouping_sets = [["location", "department_id"], ["location"]]
    level = when(grouping("department_id") == 1, "location").otherwise("department")
    subtotals = with_location.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"), *sums
    )
    # Grouping sets return no rows for empty input, but the company row must always be present.
    grand_total = per_department.agg(lit("company").alias("level"), *sums)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *grouping_sets[0], *counts, "total_payroll"
    )


def aggregate_by_currency(employee_pay: DataFrame) -> DataFrame:
    """Aggregate payroll by department and currency, flagging multi-currency departments."""
    totals = employee_pay.groupBy(
        "department_id", currency_code("currency").alias("currency")
    ).agg(
        F.count("*").alias("employee_count"), total(PAY_COLUMN).alias("total_payroll")
    )
    totals = materialize(totals)
    mixed_flags = totals.groupBy("department_id").agg(
        (F.count("currency") > 1).alias("mixed")
    )
    return lookup_join(totals, mixed_flags, ["department_id"], nulls_match=True)


def get_pay_by_group(
    group_column: str, employees: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Return compensation per distinct (group, employee) pair, dropping null groups and pay."""
    members = (
        employees.filter(col(group_column).isNotNull())
        .select(group_column, "employee_id")
        .distinct()
    )
    member_pay = with_pay(members, salaries).filter(col(PAY_COLUMN).isNotNull())
    return materialize(member_pay.select(group_column, "employee_id", PAY_COLUMN))


def rank_top_earners(members: DataFrame, group_column: str, top_n: int) -> DataFrame:
    """Return the members whose pay ranks in the ``top_n`` of their group, including ties.

    Distinct pay values are ranked instead of employees, to avoid skew when many have equal pay.
    """
    pay_desc_window = Window.partitionBy(group_column).orderBy(desc(PAY_COLUMN))
    higher_paid_count = F.sum("count").over(pay_desc_window) - col("count")
    top_pay_levels = (
        members.groupBy(group_column, PAY_COLUMN)
        .count()
        .withColumn("level", row_number().over(pay_desc_window))
        .filter(col("level") <= top_n)
        .select(group_column, PAY_COLUMN, (higher_paid_count + 1).alias("pay_rank"))
        .filter(col("pay_rank") <= top_n)
        .withColumn("pay_rank", col("pay_rank").cast("int"))
    )
    return lookup_join(members, top_pay_levels, [group_column, PAY_COLUMN], "inner")


def compare_with_peers(members: DataFrame, group_column: str) -> DataFrame:
    """Compare each member's pay with the exact median and distribution of their group."""
    ranked = materialize(rank_values(members, [group_column], PAY_COLUMN))
    medians = ranked.groupBy(group_column).agg(
        median_of_ranked(PAY_COLUMN).alias("peer_median")
    )
    with_stats = lookup_join(
        lookup_join(members, ranked, [group_column, PAY_COLUMN]),
        medians,
        [group_column],
    )
    return with_stats.select(
        *members.columns,
        col("group_size").alias("peer_count"),
        "peer_median",
        try_divide(PAY_COLUMN, "peer_median").alias("pay_ratio"),
        (col("below") / col("group_size")).alias("share_below"),
    )


def tenure_band(years: Column) -> Column:
    """Map years of service to a tenure band name."""
    bands = (
        when(years >= min_years, name)
        for name, min_years in reversed(TENURE_BANDS.items())
    )
    return coalesce(*bands, lit("unknown"))


def summarise_tenure(enriched: DataFrame, run_date: date) -> DataFrame:
    """Summarise headcount, tenure and pay by location and band. Future hires have null tenure."""
    years = when(col("hire_date") <= run_date, col("tenure_years").cast("decimal(6,1)"))
    return enriched.groupBy("location", tenure_band(years).alias("tenure_band")).agg(
        F.count("*").alias("employee_count"),
        try_divide(F.sum(years).cast("double"), F.count(years)).alias(
            "avg_tenure_years"
        ),
        expr(rounded_mean_sql(f"sum({PAY_COLUMN})", f"count({PAY_COLUMN})")).alias(
            "avg_compensation"
        ),
    )


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payroll and employment types by department, location and company, for a dashboard.

    ``level`` distinguishes subtotal rows from groups with a null location or department. The rows
    at each level sum to the company total.
    """
    employees, salaries, departments = read_raw_tables(spark, data_dir, *EXPORTS)
    return roll_up_payroll(with_pay(employees, salaries), departments)


def payroll_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's payroll by currency, flagging multi-currency departments.

    The gold summary does not convert currencies; ``mixed`` marks where its total is misleading.
    """
    employees, salaries = read_raw_tables(spark, data_dir, "employees", "salaries")
    return aggregate_by_currency(with_pay(employees, salaries, "currency"))


def top_earners(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the highest-paid employees in each department, including ties.

    Employees with equal compensation share a rank, so a department can exceed ``top_n`` rows.
    """
    members = get_pay_by_group(
        "department_id", *read_raw_tables(spark, data_dir, "employees", "salaries")
    )
    return rank_top_earners(members, "department_id", top_n)


def pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's compensation with that of peers with the same job title.

    Intended for pay reviews. ``pay_ratio`` is pay divided by the exact peer median, and
    ``share_below`` is the fraction of peers paid less. The peer group includes the employee.
    """
    members = get_pay_by_group(
        "job_title", *read_raw_tables(spark, data_dir, "employees", "salaries")
    )
    return compare_with_peers(members, "job_title")


def tenure_summary(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Report headcount, average tenure and average compensation by location and tenure band.

    Bands use tenure rounded to a tenth of a year. Employees with unparseable or future hire dates
    fall in the ``unknown`` band.
    """
    return summarise_tenure(
        enrich(*read_raw_tables(spark, data_dir, *EXPORTS), run_date), run_date
    )
