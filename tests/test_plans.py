"""Physical plans: filters reach the scans, the mapping is broadcast, no Python runs per row."""

from budgetlens.plans import jobs


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_ledger_filters_reach_the_scan(spark, sf_dir):
    text = plan_text(jobs.actuals_by_group_month(spark, sf_dir))
    assert "GreaterThanOrEqual(posting_date,2025-01-01)" in text and "LessThan(posting_date,2026-01-01)" in text
    assert "In(level1," in text


def test_plan_filters_reach_the_scan_and_mapping_is_broadcast(spark, sf_dir):
    text = plan_text(jobs.map_plan(spark, sf_dir))
    assert "EqualTo(snapshot,PLANO 2024-2027 REV 2)" in text and "EqualTo(year_num,2025)" in text
    assert "BroadcastHashJoin" in text


def test_no_python_udfs_in_report_plans(spark, sf_dir):
    for job in (jobs.reconcile_cells, jobs.display_table, jobs.kpi_display, jobs.entity_report_matrices):
        text = plan_text(job(spark, sf_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_ledger_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(jobs.actuals_by_group_month(spark, sf_dir))
    assert "memo" not in text and "level2" not in text


def test_reports_read_the_ledger_twice_at_most(spark, sf_dir):
    for job in (jobs.reconcile_cells, jobs.entity_report_matrices, jobs.ledger_exclusion_audit):
        scans = [x for x in plan_text(job(spark, sf_dir)).splitlines() if "FileScan" in x and "ledger_postings" in x]
        assert 1 <= len(scans) <= 2
