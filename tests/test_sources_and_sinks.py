"""CSV sheets, JDBC, parameterised SQL and run publishing, in fresh temporary folders."""

import os

import pytest

from pyspark.sql import functions as F

from budgetlens.plans import publish
from budgetlens.sources.csv import read_forecast_csv, read_mapping_csv
from budgetlens.sources.jdbc import read_jdbc
from budgetlens.sources.sql import run_sql
from budgetlens.sources import sinks


def test_mapping_csv_with_bom_quotes_empty_field_and_blank_lines(spark, scratch):
    path = os.path.join(scratch, "mapping.csv")
    # Made-up sheet: BOM, a renamed header, a quoted comma, an empty group and trailing blank lines.
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿Natureza,Grupo,Tipo Fluxo\n")
        f.write('Salários,PESSOAL,Despesa\n"Aluguel, Imóveis",CUSTOS,Despesa\nReserva,,Despesa\n\n\n')
    rows = read_mapping_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("Salários", "PESSOAL", "Despesa"), ("Aluguel, Imóveis", "CUSTOS", "Despesa"),
                                        ("Reserva", None, "Despesa")]


def test_forecast_csv_missing_file_is_empty(spark, scratch):
    df = read_forecast_csv(spark, os.path.join(scratch, "absent.csv"), "revenue")
    assert df.count() == 0 and df.columns == ["line_id", "entity_id", "flow", "grp", "month_label", "amount"]
    path = os.path.join(scratch, "forecast.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Grupo,Mes,Valor\nFEES,jan,742554.0\nGRANTS,fev,0\n\n")
    rows = read_forecast_csv(spark, path, "revenue").select("grp", "month_label", F.col("amount").cast("string")).collect()
    assert [tuple(r) for r in rows] == [("FEES", "jan", "742554.00"), ("GRANTS", "fev", "0.00")]


def test_jdbc_partitioned_read_from_embedded_database(spark):
    # An in-memory embedded database lives inside this JVM; it opens no port.
    url = "jdbc:derby:memory:budgetlens_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    lines = spark.range(1, 101).select(F.col("id").alias("line_id"), (F.col("id") % 12 + 1).alias("month_num"),
                                       (F.col("id") * 10).cast("decimal(18,2)").alias("amount"))
    lines.write.format("jdbc").option("url", url).option("dbtable", "plan_lines").options(**props) \
        .mode("overwrite").save()
    df = read_jdbc(spark, url, table="plan_lines", partition_column="line_id", lower_bound=1, upper_bound=100,
                   num_partitions=4, properties=props)
    assert df.rdd.getNumPartitions() == 4
    assert df.where("month_num = 1").count() == 8
    # Spark created the columns with quoted lower-case names, so the query quotes them too.
    q = read_jdbc(spark, url, query='SELECT "month_num", SUM("amount") AS total FROM plan_lines GROUP BY "month_num"',
                  properties=props)
    assert q.count() == 12


def test_parameterised_sql_binds_repeated_markers(spark):
    df = spark.range(10).select(F.col("id").cast("int").alias("n"))
    out = run_sql(spark, "SELECT count(*) AS c, ':lo' AS text FROM t WHERE n >= :lo AND n < :lo + :span",
                  {"lo": 3, "span": 4}, views={"t": df}).collect()[0]
    assert out.c == 4 and out.text == ":lo"


def test_publish_replaces_only_its_run(spark, sf_dir, scratch):
    target = os.path.join(scratch, "published")
    first = {r.table_name: r.row_count for r in publish.publish_report(spark, sf_dir, target, month_end=12).collect()}
    publish.publish_report(spark, sf_dir, target, month_end=6).collect()
    again = {r.table_name: r.row_count for r in publish.publish_report(spark, sf_dir, target, month_end=12).collect()}
    assert first == again and first["kpis"] == 1 and first["matrix_summary"] == 2
    cells = publish.published_table(spark, target, "cells")
    per_run = {r.month_end: r["count"] for r in cells.groupBy("month_end").count().collect()}
    assert per_run[12] == first["cells"] and 0 < per_run[6] < per_run[12]


def test_failed_or_empty_rerun_of_a_published_run(spark, sf_dir, scratch, monkeypatch):
    target = os.path.join(scratch, "published")
    args = (spark, sf_dir, target, 2025, "PLANO 2024-2027 REV 2", 3)
    before = {r.table_name: r.row_count for r in publish.publish_report(*args).collect()}

    def broken(*_):
        raise RuntimeError("stopped half way")
    with monkeypatch.context() as patched:
        patched.setattr(publish, "budget_report_outputs", broken)
        with pytest.raises(RuntimeError):
            publish.publish_report(*args)
    assert {x: publish.published_table(spark, target, x).count() for x in publish.PUBLISHED_TABLES} == before
    with monkeypatch.context() as patched:
        cells = publish.BudgetInputs.cells
        patched.setattr(publish.BudgetInputs, "cells", lambda self, *a: cells(self, *a).where("flow = 'expense'"))
        publish.publish_report(*args)
    assert publish.published_table(spark, target, "matrix_revenue").where("grp <> 'TOTAL GERAL'").count() == 0
    history = {(r.run_no, r.table_name): r.replaced_by for r in publish.publish_history(spark, target).collect()}
    assert history[1, "cells"] == 2 and history[2, "cells"] is None and len(history) == 12


def test_typed_csv_sheets(spark):
    from budgetlens.operators.forecast import typed_forecast_ingest
    from budgetlens.sources.csv import parse_sheets
    # made up for this test
    text = '\ufeffGrupo,Mes,Valor\r\n"A, ""b""",jan,742554.0\r\n\r\n x ,FEV,0\n,mar,1\nc,feb,1\nc,mar,"1,5"\nc,mar,'
    sheets = spark.createDataFrame([(1, 7, "expense", text), (2, 7, "revenue", "Grupo,Mes,Valor")], "file_id long, entity_id int, flow string, content string")
    valid, quarantine = typed_forecast_ingest(parse_sheets(sheets, "grp string, month_label string, typed string"))
    assert {(r.grp, r.month_num, float(r.amount)) for r in valid.collect()} == {('A, "B"', 1, 742554.0), ("X", 2, 0.0)}
    assert sorted(r.reason for r in quarantine.collect()) == ["amount", "amount", "group", "month"]


def test_write_and_read_round_trip(spark, scratch):
    df = spark.range(5).select(F.col("id"), F.lit("x").alias("s"))
    back = sinks.write_and_read(spark, df, os.path.join(scratch, "t"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_cli_rejects_bad_cutoff_before_reading(scratch):
    from budgetlens.cli import main
    assert main(["budget-report", "--data-dir", "/nonexistent", "--output-dir", scratch, "--month-end", "13"]) == 1


def test_budget_report_without_forecast_table_and_from_the_command_line(spark, scratch):
    from budgetlens.cli import main
    from tests.conftest import TABLES, data_root
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in TABLES:
        if name != "forecast_lines":
            os.symlink(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    written = publish.run_budget_report(spark, folder, output_dir=os.path.join(scratch, "out"))
    assert written["cells"].where("forecast <> 0").count() == 0 and written["cells"].count() > 0
    out = os.path.join(scratch, "cli")
    assert main(["budget-report", "--data-dir", folder, "--output-dir", out, "--month-end", "6"]) == 0
    assert sorted(os.listdir(out)) == sorted(["cells", "surplus_deficit", "kpis", "matrix_revenue",
                                              "matrix_expense", "matrix_summary"])
    assert spark.read.parquet(os.path.join(out, "cells")).agg({"month_num": "max"}).collect()[0][0] <= 6


def test_cli_runs_a_named_job_and_rejects_unknown_ones(spark, sf_dir, scratch):
    from budgetlens.cli import main
    out = os.path.join(scratch, "kpis")
    assert main(["run", "kpi_totals", "--data-dir", sf_dir, "--output-dir", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["run", "no_such_job", "--data-dir", sf_dir, "--output-dir", os.path.join(scratch, "x")]) == 1
    assert main(["run", "kpi_by_cutoff", "--data-dir", sf_dir, "--output-dir", out, "--set", "year=2024"]) == 0
    from budgetlens.plans import jobs
    assert sorted(spark.read.parquet(out).collect()) == sorted(jobs.kpi_by_cutoff(spark, sf_dir, year=2024).collect())
    assert main(["run", "kpi_totals", "--data-dir", sf_dir, "--output-dir", out, "--set", "no_such=1"]) == 1


def test_report_from_a_database_and_typed_sheets(spark, scratch):
    from budgetlens.cli import main
    from tests import builders
    url, snapshot = "jdbc:derby:memory:report;create=true", "PLANO 2024-2027 REV 2"
    ledger = builders.ledger(spark, [("2025-01-05", "RECEITAS", "G", "acc", 7), ("2025-01-06", "DESPESAS", "H", "x", 3), ("2025-02-01", "DESPESAS", "H", "x", 4)])
    expense, revenue = builders.plans(spark, [("expense", snapshot, "n", 2025, 1, 10), ("revenue", snapshot, "m", 2025, 1, 20)])
    for name, table in (("ledger_postings", ledger), ("expense_plan", expense), ("revenue_plan", revenue)):
        texts = ", ".join(f"{x.name} VARCHAR(100)" for x in table.schema if x.dataType.typeName() == "string")
        table.na.fill("").write.option("createTableColumnTypes", texts).jdbc(url, name, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    sheets = {"mapping": "a,b,c\nN,H,Despesa\nM,OTHER,Receita\n", "forecast": "Grupo,Mes,Valor\nh,jan,5\n"}
    for name, text in sheets.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8-sig") as file:
            file.write(text)
    builders.mapping(spark, [("unused", "G", "Despesa")]).write.parquet(f"{scratch}/nature_mapping.parquet")
    out = os.path.join(scratch, "out")
    assert main(["budget-report", "--data-dir", scratch, "--output-dir", out, "--jdbc-url", url, "--jdbc-split", "posting_id", "1", "3", "2",
                 "--mapping-csv", f"{scratch}/mapping.csv", "--expense-forecast-csv", f"{scratch}/forecast.csv", "--relabel", "ACC=OTHER"]) == 0
    cells = {(x.flow, x.grp, x.month_num): (int(x.planned), int(x.actual), int(x.forecast)) for x in spark.read.parquet(f"{out}/cells").collect()}
    assert cells == {("revenue", "OTHER", 1): (20, 7, 0), ("expense", "H", 1): (10, 3, 5), ("expense", "H", 2): (0, 4, 0)}
