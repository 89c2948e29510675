"""Plan checks: reports stay in the JVM, scans read only the columns they need, hot keys pre-aggregate."""

import pytest

from loglens.plans import access_jobs, terms_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    access_jobs.failed_requests, access_jobs.ajax_requests, access_jobs.daily_url_summary,
    access_jobs.url_latency_quantiles, access_jobs.top_failed_urls_daily, access_jobs.word_count,
    terms_jobs.standardize_amounts, terms_jobs.normalize_timestamps,
])
def test_no_python_in_plan(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_scan_reads_only_the_line(spark, small_tables):
    plan = _plan(access_jobs.failed_requests(spark, small_tables))
    assert "ReadSchema: struct<value:string>" in plan


def test_counts_aggregate_before_shuffle(spark, small_tables):
    plan = _plan(access_jobs.ip_hits(spark, small_tables))
    assert "partial_count" in plan


def _count(plan, node):
    return plan.count(node)


def test_copies_are_counted_after_lines_are_dealt_out(spark):
    from loglens.operators.logfiles import dedup_shipped_lines
    from tests.conftest import lines_df

    reading = _plan(dedup_shipped_lines(lines_df(spark, ["a", "b"]))).split("Exchange ")
    assert len(reading) == 2 and "Aggregate" in reading[0] and "Aggregate" not in reading[1]


def test_percentiles_aggregate_before_the_window(spark, small_tables):
    from loglens.plans import access_jobs as A

    plan = _plan(A.url_latency_quantiles(spark, small_tables))
    window_at = plan.index("Window")
    assert "HashAggregate(keys=[url" in plan[window_at:]  # the (url, latency) pre-aggregate sits below the window


def test_top_k_ranks_in_buckets_first(spark, small_tables):
    from loglens.plans import access_jobs as A

    plan = _plan(A.top_failed_urls_daily(spark, small_tables))
    assert _count(plan, "Window [row_number()") == 2
    assert "_bucket" in plan


def test_sample_moves_only_ids_and_broadcasts_the_choice(spark, small_tables):
    from loglens.plans import access_jobs as A

    plan = _plan(A.sample_exact(spark, small_tables, k=10, seed=1))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "BroadcastHashJoin" in plan


def test_configured_run_reads_every_line_once(spark, scratch):
    """Of three entries over overlapping sources, all are served by one pass; counted as the lines are read."""
    from loglens.plans.report_jobs import ReportEntry, run_configured_reports
    from tests.conftest import lines_df
    from tests.test_golden_log import GOLDEN

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    lines = lines_df(spark, GOLDEN).unionByName(lines_df(spark, GOLDEN, log_file="/elsewhere/x"))
    entries = [ReportEntry(1, "A", "ip_hits", "/data/accesslog/"), ReportEntry(2, "B", "access_reports", "/data/accesslog/h1/"),
               ReportEntry(3, "C", "access_reports", "/*/x"), ReportEntry(4, "D", "ip_hits", "/nothing/")]
    result = run_configured_reports(spark, entries, lines.mapInArrow(counted, lines.schema), f"{scratch}/reports", echo=False)
    assert [r.source_lines for r in result.orderBy("job_id").collect()] == [9, 9, 9, 0]
    assert read.value == 2 * len(GOLDEN)


def test_lateness_audit_windows_are_per_offset_block(spark, small_tables):
    from loglens.plans import message_jobs as M

    plan = _plan(M.late_message_audit(spark, small_tables))
    assert "windowspecdefinition(topic#" in plan and "_block" in plan


def test_message_time_range_reaches_the_scan(spark, small_tables):
    from loglens.plans import message_jobs as M

    plan = _plan(M.merge_word_counts(spark, small_tables))
    scan = [line for line in plan.split("\n") if "log_messages.parquet" in line][0]
    pushed = scan[scan.index("PushedFilters"):]
    # The plan text truncates long filter lists; the range start and the topic test lead it.
    assert "GreaterThanOrEqual(timestamp" in pushed and "IsNotNull(topic)" in pushed
