"""The ledger stream: batches in any grouping and order, restarts and replays give the batch result."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from budgetlens.operators import ledger as lg
from budgetlens.plans.inputs import DEFAULT_SNAPSHOT, BudgetInputs
from budgetlens.plans.reference_sql import LEDGER_MERGE_SQL, LEDGER_STREAM_ACTUALS_SQL
from budgetlens.sources import tables
from budgetlens.streaming.ledger import STATE_CONF, MaintainedLedger, newest_loads, run_ledger_stream
from budgetlens.streaming.report import PART, run_live_report
from tests import builders
from tests.compare import assert_same, spark_rows


def split_by_load_time(spark, data_dir, out_dir, parts):
    """Write the ledger as ``parts`` files in loaded_at order, as loads would arrive."""
    ledger = spark.read.parquet(f"{data_dir}/ledger_postings.parquet")
    ranked = ledger.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "posting_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(out_dir, f"part{p:02d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage_files(paths, source_dir):
    """Put the files of each path into the source folder, unless they are there."""
    os.makedirs(source_dir, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(source_dir, os.path.basename(path) + "-" + name)
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop before the end of the last batch would."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


@pytest.fixture(scope="module")
def load_files(spark, odd_dir, tmp_path_factory):
    return split_by_load_time(spark, odd_dir, str(tmp_path_factory.mktemp("loads")), 4)


def test_restarts_and_replays_give_the_batch_result(spark, odd_dir, load_files, scratch):
    source = os.path.join(scratch, "source")
    stage_files(load_files[:3], source)
    ledger = run_ledger_stream(spark, source, scratch, max_files_per_trigger=1)
    before = spark_rows(ledger.actuals())
    assert forget_last_commit(ledger.checkpoint) == 2
    assert spark_rows(run_ledger_stream(spark, source, scratch).actuals()) == before
    stage_files(load_files, source)
    ledger = run_ledger_stream(spark, source, scratch)
    assert_same(ledger.actuals().drop("postings"), LEDGER_STREAM_ACTUALS_SQL, odd_dir)
    assert_same(ledger.current(), LEDGER_MERGE_SQL, odd_dir)


def test_late_and_repeated_loads_change_nothing_newer(spark, odd_dir, load_files, scratch):
    for turn, path in enumerate([load_files[3], load_files[1], load_files[0], load_files[1], load_files[2]]):
        source = os.path.join(scratch, "source")
        os.makedirs(source, exist_ok=True)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{turn}-{name}"))
        ledger = run_ledger_stream(spark, source, scratch)
    assert_same(ledger.actuals().drop("postings"), LEDGER_STREAM_ACTUALS_SQL, odd_dir)
    assert_same(ledger.current(), LEDGER_MERGE_SQL, odd_dir)


def test_postings_are_merged_without_a_python_function(spark, odd_dir):
    loads = spark.readStream.schema(spark.read.parquet(f"{odd_dir}/ledger_postings.parquet").schema).parquet(odd_dir)
    plan = newest_loads(loads)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Arrow" not in plan


def test_a_repeated_load_changes_no_cell(spark, load_files, scratch):
    source = os.path.join(scratch, "source")
    stage_files(load_files[:1], source)
    run_ledger_stream(spark, source, scratch)
    for name in os.listdir(source):
        os.link(os.path.join(source, name), os.path.join(source, f"again-{name}"))
    ledger = run_ledger_stream(spark, source, scratch)
    assert ledger.changes().where("batch = 0").count() and not ledger.changes().where("batch = 1").count()
    assert not any(spark.conf.get(x, None) == value for x, value in STATE_CONF.items())


def test_jobs_read_a_ledger_of_several_part_files(spark, odd_dir, scratch):
    from budgetlens.streaming import jobs
    spark.read.parquet(f"{odd_dir}/ledger_postings.parquet").repartition(3).write.parquet(f"{scratch}/ledger_postings.parquet")
    assert_same(jobs.ledger_merge(spark, scratch), LEDGER_MERGE_SQL, odd_dir)
    assert_same(jobs.ledger_stream_actuals(spark, scratch), LEDGER_STREAM_ACTUALS_SQL, odd_dir)


def test_actuals_are_maintained_without_texts_they_do_not_need(spark, odd_dir, scratch):
    from budgetlens.streaming import jobs
    assert_same(jobs.ledger_stream_actuals(spark, odd_dir, scratch), LEDGER_STREAM_ACTUALS_SQL, odd_dir)
    assert not {"memo", "level2"} & set(MaintainedLedger(spark, scratch).current().columns)


def yearly_reports(src, years):
    """The report of each year, worked out anew."""
    found = None
    for year in years:
        cells = src.cells(year, DEFAULT_SNAPSHOT, 12, by=["entity_id"]).withColumn("year_num", F.lit(year))
        found = cells if found is None else found.unionByName(cells)
    return found


def test_live_report_equals_a_report_for_each_year(spark, odd_dir, load_files, scratch):
    source, src = os.path.join(scratch, "source"), BudgetInputs.from_dir(spark, odd_dir)
    stage_files(load_files[:2], source)
    run_live_report(spark, source, scratch, src)
    assert not {"memo", "level2"} & set(MaintainedLedger(spark, scratch).current().columns)
    stage_files(load_files, source)
    report = run_live_report(spark, source, scratch, src, max_files_per_trigger=1).rows()
    expected = yearly_reports(src, range(2023, 2028))
    assert spark_rows(report.select(*expected.columns)) == spark_rows(expected)


def test_live_report_follows_a_posting_to_another_year_and_entity(spark, scratch):
    source = os.path.join(scratch, "source")
    expense, revenue = builders.plans(spark, [("expense", DEFAULT_SNAPSHOT, "n", 2025, 1, 10, 3)])
    forecasts = builders.forecast(spark, [("expense", "G", "jan", 5, 1, 2)])
    mapping = builders.mapping(spark, [("N", "G", "Despesa")])

    def load(date, entity, day):
        loaded = builders.LOADED.replace(day=day)
        rows = builders.ledger(spark, [(date, "DESPESAS", "G", "a", 7, 1, loaded, entity)])
        rows.coalesce(1).write.mode("append").parquet(source)
        return BudgetInputs(rows, expense, revenue, mapping, forecasts)

    for day, (date, entity, years) in enumerate([("2024-02-01", 1, {2024, 2025}), ("2025-02-01", 4, {2025}), ("2026-01-01", 1, {2025, 2026})], 1):
        src = load(date, entity, day)
        report = run_live_report(spark, source, scratch, src).rows()
        expected = yearly_reports(src, sorted(years))
        assert {x.year_num for x in report.select("year_num").distinct().collect()} == years
        assert spark_rows(report.select(*expected.columns)) == spark_rows(expected)
    assert set(PART) <= set(report.columns)


def test_reports_from_the_maintained_current_ledger_match_raw_loads(spark, odd_dir, load_files, scratch):
    source, path = os.path.join(scratch, "source"), os.path.join(scratch, "current")
    stage_files(load_files, source)
    lg.write_current_ledger(run_ledger_stream(spark, source, scratch).current(), path)
    raw = BudgetInputs.from_dir(spark, odd_dir)
    kept = BudgetInputs.from_dir(spark, odd_dir, current_ledger=path, years=(2025, 2025))
    args = (2025, "PLANO 2024-2027 REV 2", 12)
    assert spark_rows(raw.cells(*args)) == spark_rows(kept.cells(*args))
    plan = kept.actual_cells(2025)._jdf.queryExecution().executedPlan().toString()
    assert "posting_year" in plan and "PartitionFilters" in plan
    assert tables.exists(spark, path)
