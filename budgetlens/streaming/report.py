"""Every entity's budget report for every year, kept current while ledger loads arrive.

The report is a table partitioned by entity and year. A batch of loads changes the actuals of some
entities and years; only their partitions are worked out again and replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetlens.operators import forecast as fc
from budgetlens.operators import plan as pl
from budgetlens.operators.reconcile import reconcile
from budgetlens.plans.inputs import DEFAULT_SNAPSHOT, BudgetInputs
from budgetlens.schemas import TOTAL
from budgetlens.sources.tables import exists
from budgetlens.streaming.ledger import ACTUALS_FROM, MaintainedLedger, run_ledger_stream

PART = ["entity_id", "year_num"]
REPORT = T.StructType([
    *[T.StructField(x, T.StringType()) for x in ("flow", "grp")],
    T.StructField("month_num", T.IntegerType()),
    *[T.StructField(x, TOTAL) for x in ("planned", "actual", "forecast", "final_value")],
    *[T.StructField(x, T.IntegerType()) for x in PART],
])


class LiveReport:
    """The report table under ``root``, for one plan snapshot; the plan, mapping and forecasts stay as they are during a run."""

    def __init__(self, spark: SparkSession, root: str, inputs: BudgetInputs, snapshot: str = DEFAULT_SNAPSHOT):
        self.spark, self.path = spark, f"{root.rstrip('/')}/report"
        lines = inputs.plan_lines().where(F.col("snapshot") == snapshot)
        self.planned = pl.map_plan(lines, inputs.mapping, PART).where("year_num IS NOT NULL")
        self.forecast = fc.forecast_cells(inputs.forecast_lines, ["entity_id"])

    def rows(self) -> DataFrame:
        """The report: one row per entity, year, flow, group and month."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], REPORT)
        return self.spark.read.schema(REPORT).parquet(self.path).where("flow IS NOT NULL")

    def refresh(self, ledger: MaintainedLedger, batch: int | None = None) -> None:
        """Work out again what a batch touched, or the whole report without one.

        A year is reported once it has actuals or a plan. When a batch opens or ends a year, the
        forecasts of all entities enter or leave the report, so that year is worked out for all.
        """
        actual = ledger.actuals().drop("postings")
        years = {x.year_num for x in actual.select("year_num").union(self.planned.select("year_num")).distinct().collect()}
        if batch is None or not exists(self.spark, self.path):
            before, touched = set(), None
        else:
            before = {x.year_num for x in self.rows().select("year_num").distinct().collect()}
            touched = ledger.changes().where(F.col("batch") == batch).select(*PART)
        turned = years ^ before
        listed = F.explode(F.array(*[F.lit(x) for x in sorted(years | before)]).cast("array<int>")).alias("year_num")
        everyone = actual.select("entity_id").union(self.planned.select("entity_id")).union(self.forecast.select("entity_id")).union(
            self.rows().select("entity_id")).distinct().select("entity_id", listed)
        whole = everyone.where(F.col("year_num").isin(*turned)) if turned else everyone.limit(0)
        parts = (whole if touched is None else whole.union(touched)).distinct()
        forecast = self.forecast.select("*", listed).where(F.col("year_num").isin(*years)) if years else self.forecast.select("*", listed).limit(0)
        own = parts.select(*[F.col(x).alias(f"_{x}") for x in PART])

        def of_parts(cells: DataFrame) -> DataFrame:
            return cells.join(own, (F.col("entity_id") == F.col("_entity_id")) & (F.col("year_num") == F.col("_year_num")), "left_semi")

        cells = reconcile(*map(of_parts, (self.planned, actual, forecast)), 12, PART)
        # A row without a flow stands in every part, so that a part left without cells is replaced too.
        rows = cells.unionByName(parts, allowMissingColumns=True).select(*[F.col(x.name).cast(x.dataType) for x in REPORT.fields])
        rows.repartition(*PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PART).parquet(self.path)


def run_live_report(spark: SparkSession, source_dir: str, root: str, inputs: BudgetInputs, snapshot: str = DEFAULT_SNAPSHOT,
                    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None, rebuild: bool = False) -> LiveReport:
    """Take in the ledger loads that arrived in ``source_dir`` since the last run and bring the report up to date.

    The ledger of ``inputs`` is not read. With ``rebuild`` the whole report is worked out again at
    the end, as is needed after the plan, the mapping or the forecasts changed.
    """
    report = LiveReport(spark, root, inputs, snapshot)
    ledger = run_ledger_stream(spark, source_dir, root, file_glob, max_files_per_trigger, report.refresh, ACTUALS_FROM)
    if rebuild or not exists(spark, report.path):
        report.refresh(ledger)
    return report
