"""End-to-end tests for every built-in job on sample, edge-case and empty tables."""

from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from crewledger.jobs import discover_jobs
from crewledger.operators.sequences import ROWS_PER_SLICE_SETTING
from crewledger.plans.profiles import PERCENTILES
from crewledger.plans.profiles_sql import EXACT_KEY_COUNTS
from crewledger.sources.warehouse import SCRATCH_PREFIX_SETTING
from tests.awkward import EdgeCaseDataGenerator, write_tables
from tests.statements import PARTIAL_RESULT_QUERIES, FULL_RESULT_QUERIES
from tests.support import assert_tables_equal, get_query_plan, run_sql, get_sample_dir

JOBS = discover_jobs()

# Force the edge-case tables through the large-table code paths, in a time zone with DST.
EDGE_CASE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    ROWS_PER_SLICE_SETTING: "4",
}


class ConcurrentJobRunner:
    """Run jobs against one data directory, concurrently because small jobs leave cores idle."""

    def __init__(self, spark, kind, data_dir):
        self.spark = spark
        self.kind = kind
        self.data_dir = data_dir
        self.plans = {}
        self._pool = ThreadPoolExecutor(6)
        self._started = {}

    def start(self, name):
        if name not in self._started:
            self._started[name] = self._pool.submit(self._run, name)
        return self._started[name]

    def result(self, name):
        return self.start(name).result()

    def sql(self, query):
        return run_sql(query, self.data_dir)

    def close(self):
        self._pool.shutdown(cancel_futures=True)

    def _run(self, name):
        session = self.spark.newSession()
        session.conf.set(SCRATCH_PREFIX_SETTING, f"{self.kind}_{name}_")
        if self.kind == "awkward":
            for key, value in EDGE_CASE_SPARK_CONF.items():
                session.conf.set(key, value)
        result_df = JOBS[name](session, self.data_dir)
        self.plans[name] = get_query_plan(result_df)
        return result_df.toArrow()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, tmp_path_factory):
    kind = request.param
    if kind == "sample":
        data_dir = get_sample_dir()
    else:
        tables = EdgeCaseDataGenerator(seed=1).tables() if kind == "awkward" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(kind), tables)
    runner = ConcurrentJobRunner(spark, kind, data_dir)
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if params.get("runs") == kind and "name" in params:
            runner.start(params["name"])
    yield runner
    runner.close()


def index_by_key(table, *keys):
    return {tuple(row[key] for key in keys): row for row in table.to_pylist()}


def test_every_job_is_tested():
    assert set(JOBS) == {
        *FULL_RESULT_QUERIES,
        *PARTIAL_RESULT_QUERIES,
        "approx_hot_keys",
        "file_skipping_report",
    }


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name, job in JOBS.items() if not (job.__doc__ and name in jobs_doc)
    ] == []


@pytest.mark.parametrize("name", FULL_RESULT_QUERIES)
def test_job_matches_reference_sql(runs, name):
    assert_tables_equal(runs.result(name), runs.sql(FULL_RESULT_QUERIES[name]))


@pytest.mark.parametrize("name", PARTIAL_RESULT_QUERIES)
def test_job_matches_reference_sql_on_common_columns(runs, name):
    actual = runs.result(name)
    expected = runs.sql(PARTIAL_RESULT_QUERIES[name])
    common_columns = [
        column for column in actual.column_names if column in expected.column_names
    ]
    assert len(common_columns) >= 2
    assert_tables_equal(actual.select(common_columns), expected.select(common_columns))


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_nested_loop_joins_or_python_udfs(runs, name):
    runs.result(name)
    assert "Physical Plan" in runs.plans[name]
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert operator not in runs.plans[name]


@pytest.mark.parametrize(
    "name", ["bronze_employees_load", "bronze_salaries_load", "bronze_departments_load"]
)
def test_bronze_load_has_single_ingestion_timestamp(runs, name):
    timestamps = runs.result(name)["_ingested_at"]
    assert timestamps.null_count == 0 and len(timestamps.unique()) <= 1


def test_streamed_rows_record_source_file(runs):
    result_pdf = runs.result("bronze_employee_updates_stream").to_pandas()
    for path, file_pdf in result_pdf.groupby("_source_file", dropna=False):
        source_rows = runs.sql(
            f"SELECT arrival_id FROM read_csv('{path}', escape = '\"')"
        )
        assert set(source_rows["arrival_id"].to_pylist()) == set(file_pdf.arrival_id)


@pytest.mark.parametrize(
    "name, column",
    [
        ("gold_dept_payroll_summary", "total_payroll"),
        ("gold_headcount_vs_budget", "over_under_budget"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_last(runs, name, column):
    values = runs.result(name)[column].to_pylist()
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )


def test_history_is_sorted_by_employee_and_start_date(runs):
    history = runs.result("silver_employee_history")
    keys = list(index_by_key(history, "employee_id", "effective_start_date"))
    assert keys == sorted(keys)


def test_compacted_rows_share_a_file(runs):
    updates_by_id = index_by_key(runs.sql("FROM salary_updates"), "arrival_id")
    compacted_files, uncompacted_files = set(), set()
    for key, row in index_by_key(
        runs.result("stream_sink_compaction"), "arrival_id"
    ).items():
        is_compacted = updates_by_id[key]["landed_at"] < datetime(2024, 10, 1)
        (compacted_files if is_compacted else uncompacted_files).add(row["data_file"])
    assert len(compacted_files) <= 1 and not compacted_files & uncompacted_files


def test_zorder_files_are_balanced_and_clustered_on_both_columns(runs):
    if runs.kind != "sample":
        pytest.skip("too few distinct values to cluster")
    result_pdf = runs.result("enriched_zorder_rewrite").to_pandas()
    row_counts = result_pdf.groupby("data_file").size()
    assert len(row_counts) >= 16 and row_counts.max() <= 2 * row_counts.mean()
    for column in ("department_id", "hire_date"):
        ranks = result_pdf[column].dropna().rank(method="dense")
        ranks_by_file = ranks.groupby(result_pdf.data_file)
        assert (
            ranks_by_file.max() - ranks_by_file.min() + 1
        ).mean() <= 0.5 * ranks.max()


def test_file_skipping_report_improves_after_clustering(runs):
    report = index_by_key(
        runs.result("file_skipping_report"), "filter_column", "layout"
    )
    assert len(report) == 4
    assert all(
        0 <= row["avg_files_read"] <= row["total_files"] for row in report.values()
    )
    if runs.kind == "sample":
        for column in ("department_id", "hire_date"):
            assert report[column, "before"]["share_skipped"] < 0.1
            assert report[column, "after"]["share_skipped"] > 0.5


def test_percentile_rank_error_is_within_half_a_percent(runs):
    exact = index_by_key(
        runs.sql(PARTIAL_RESULT_QUERIES["approx_salary_percentiles"]), "effective_year"
    )
    for year, row in index_by_key(
        runs.result("approx_salary_percentiles"), "effective_year"
    ).items():
        salaries = exact[year]["salaries"]
        for name, quantile in PERCENTILES.items():
            assert row[name] in salaries
            assert bisect_left(salaries, row[name]) <= (quantile + 0.005) * len(
                salaries
            )
            assert bisect_right(salaries, row[name]) >= (quantile - 0.005) * len(
                salaries
            )


@pytest.mark.parametrize(
    "name, keys, estimate, truth",
    [
        (
            "approx_employees_with_pay_records",
            ["period"],
            "approx_employees",
            "employees",
        ),
        (
            "approx_column_profile",
            ["snapshot_date", "column_name"],
            "approx_distinct",
            "variety",
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(runs, name, keys, estimate, truth):
    exact = index_by_key(runs.sql(PARTIAL_RESULT_QUERIES[name]), *keys)
    for key, row in index_by_key(runs.result(name), *keys).items():
        assert row[estimate] == pytest.approx(exact[key][truth], rel=0.05, abs=2)


def test_detects_all_hot_keys_and_excludes_infrequent_keys(runs):
    hot_keys = index_by_key(
        runs.result("approx_hot_keys"), "source_column", "key_value"
    )
    exact = index_by_key(runs.sql(EXACT_KEY_COUNTS), "source_column", "key_value")
    frequencies = {
        key: row["key_rows"] / int(row["total_rows"]) for key, row in exact.items()
    }
    assert {key for key, frequency in frequencies.items() if frequency >= 0.01} <= set(
        hot_keys
    )
    for key, row in hot_keys.items():
        assert frequencies[key] >= 0.005
        assert row["total_rows"] == exact[key]["total_rows"]
        assert row["approx_rows"] / row["total_rows"] == pytest.approx(
            frequencies[key], abs=0.005
        )


def test_predictions_are_finite_and_in_range(runs):
    assert (
        runs.result("pay_model").to_pandas().predicted_salary.between(1e-9, 1e30).all()
    )
    assert (
        runs.result("attrition_model").to_pandas().leave_probability.between(0, 1).all()
    )
    assert (
        runs.result("payroll_forecast")
        .to_pandas()
        .forecast_payroll.abs()
        .lt(1e30)
        .all()
    )


def test_anomaly_ranks_match_descending_scores(runs):
    scores_pdf = runs.result("salary_anomaly_scores").to_pandas()
    assert (
        scores_pdf.anomaly_rank
        == scores_pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()
