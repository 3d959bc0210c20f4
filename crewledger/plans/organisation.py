"""Reporting hierarchy analysis and duplicate employee detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, count_if, posexplode, when

from crewledger.functions.text import empty_to_null, read_date, trim_lower
from crewledger.operators.components import connected_components
from crewledger.operators.hierarchy import (
    find_ancestors,
    find_cycles,
    find_roots,
    subtree_totals,
)
from crewledger.operators.joins import lookup_join
from crewledger.plans.enrichment import PAY_COLUMN, current_pay
from crewledger.schemas import TOTAL_TYPE
from crewledger.sources.raw import read_raw_table, read_raw_tables
from crewledger.sources.scratch import materialize

# Match keys shared by more ids than this are treated as placeholders and excluded from matching.
PLACEHOLDER_THRESHOLD = 20


def build_reporting_edges(employees: DataFrame) -> DataFrame:
    """Build an edge list with each employee as ``node`` and their manager as ``parent``.

    If an employee has several managers, the smallest id is used. An employee whose manager is
    missing from ``employees`` gets a null parent and is flagged as ``orphaned``.
    """
    nodes = (
        employees.filter(col("employee_id").isNotNull())
        .groupBy(col("employee_id").alias("node"))
        .agg(F.min("manager_id").alias("manager_id"))
    )
    manager_lookup = nodes.select(
        col("node").alias("manager_id"), col("node").alias("parent")
    )
    is_orphaned = col("manager_id").isNotNull() & col("parent").isNull()
    edges = lookup_join(nodes, manager_lookup, ["manager_id"])
    return materialize(edges.select("node", "parent", is_orphaned.alias("orphaned")))


def resolve_hierarchy(edges: DataFrame) -> DataFrame:
    """Return each employee's root manager, depth and status (rooted, orphaned or loop)."""
    roots = edges.filter(col("parent").isNull()).select(
        col("node").alias("root"), "orphaned"
    )
    status = (
        when(col("root").isNull(), "loop")
        .when(col("orphaned"), "orphaned")
        .otherwise("rooted")
    )
    resolved = lookup_join(find_roots(edges), roots, ["root"]).select(
        "node", "root", "depth", status
    )
    return resolved.toDF("employee_id", "root_id", "depth", "status")


def aggregate_teams(edges: DataFrame, salaries: DataFrame) -> DataFrame:
    """Aggregate headcount and payroll under each manager, excluding those in or below a cycle."""
    pay = current_pay(salaries).select(col("employee_id").alias("node"), PAY_COLUMN)
    return subtree_totals(edges.join(pay, "node", "left"), PAY_COLUMN).select(
        col("node").alias("manager_id"),
        col("children").alias("direct_reports"),
        col("descendants").alias("total_reports"),
        col("height").alias("levels_below"),
        col(PAY_COLUMN).cast(TOTAL_TYPE).alias("team_payroll"),
    )


def find_reporting_cycles(edges: DataFrame) -> DataFrame:
    """Return employees in reporting cycles, with each cycle's size and the headcount below it."""
    affected_nodes = materialize(find_cycles(edges))
    cycle_stats = affected_nodes.groupBy("loop").agg(
        count_if("on_loop").alias("loop_size"),
        count_if(~col("on_loop")).alias("people_below"),
    )
    members = lookup_join(
        affected_nodes.filter("on_loop").drop("on_loop"), cycle_stats, ["loop"]
    )
    return members.withColumnsRenamed(
        {"node": "employee_id", "parent": "manager_id", "loop": "loop_id"}
    )


def cluster_duplicate_employees(employees: DataFrame) -> DataFrame:
    """Cluster ids that match, directly or transitively, on email or on name and hire date.

    Each id is linked only to the smallest id sharing its match key, which avoids all-pairs edges.
    """
    email, name = (
        empty_to_null(trim_lower(column)) for column in ("email", "full_name")
    )
    hire_date = read_date("hire_date").cast("string")
    key_columns = ["kind", "clue"]
    match_keys = materialize(
        employees.select(
            "employee_id", posexplode(array(email, concat(hire_date, name)))
        )
        .toDF("employee_id", *key_columns)
        .dropna()
        .distinct()
    )
    shared_keys = (
        match_keys.groupBy(*key_columns)
        .agg(F.min("employee_id").alias("smallest_id"), count("*").alias("holders"))
        .filter(col("holders").between(2, PLACEHOLDER_THRESHOLD))
    )
    edges = lookup_join(match_keys, shared_keys, key_columns, "inner")
    members = connected_components(edges, "employee_id", "smallest_id")
    clusters = lookup_join(members, members.groupBy("component").count(), ["component"])
    return clusters.toDF("employee_id", "cluster_id", "cluster_size")


def org_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth and root manager, handling missing managers and cycles.

    ``status`` is ``rooted`` if the root has no manager, ``orphaned`` if the root's manager is
    unknown, and ``loop`` if the chain leads into a cycle, in which case root and depth are null.
    """
    return resolve_hierarchy(
        build_reporting_edges(read_raw_table(spark, data_dir, "employees"))
    )


def org_reporting_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy's transitive closure, for filtering reports to a manager's subtree.

    ``distance`` is 1 for a direct report. Each cycle member is paired once with every other member.
    """
    closure = find_ancestors(
        build_reporting_edges(read_raw_table(spark, data_dir, "employees"))
    )
    renamed = closure.withColumnsRenamed(
        {"ancestor": "manager_id", "node": "employee_id"}
    )
    return renamed.select("manager_id", "employee_id", "distance")


def org_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and payroll across each manager's direct and indirect reports.

    Team payroll excludes the manager's own pay. Employees in or below a cycle are excluded.
    """
    employees, salaries = read_raw_tables(spark, data_dir, "employees", "salaries")
    return aggregate_teams(build_reporting_edges(employees), salaries)


def org_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cycles in the hierarchy and the number of employees each one disconnects.

    Returns one row per cycle member, since correcting any member's manager breaks the cycle.
    """
    return find_reporting_cycles(
        build_reporting_edges(read_raw_table(spark, data_dir, "employees"))
    )


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee ids that likely belong to one person, who would be counted and paid twice.

    Ids match on email, or on name and hire date. Matching is case-insensitive and transitive.
    ``cluster_id`` is the smallest employee id in the cluster.
    """
    return cluster_duplicate_employees(read_raw_table(spark, data_dir, "employees"))
