"""The current ledger and per-entity actuals, maintained from a stream of ledger loads.

Loads arrive as files appended to a folder. A streaming aggregation holds the newest load of each
posting in its state, which Spark keeps in the checkpoint. A batch updates the state of its own
postings only. Their former versions leave the actuals and their newest ones enter: a restated
posting takes its old amount out of its old cell and puts the new amount into its new cell, so
late loads and restatements update past months.

After a stop the stream goes on from its checkpoint. A batch that is run again starts from the
same state and replaces what it wrote before, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetlens.operators import ledger as lg
from budgetlens.schemas import LEDGER, TOTAL
from budgetlens.sources.tables import exists

#: The columns besides ``posting_id`` and ``loaded_at`` that decide what a posting adds to the actuals.
ACTUALS_FROM = ["entity_id", "posting_date", "level1", "level3", "level4", "amount"]
CELL_KEYS = ["entity_id", "year_num", "month_num", "flow", "grp"]
CELLS = T.StructType([
    T.StructField("entity_id", T.IntegerType()),
    T.StructField("year_num", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("flow", T.StringType()),
    T.StructField("grp", T.StringType()),
    T.StructField("actual", TOTAL),
    T.StructField("postings", T.LongType()),
    T.StructField("batch", T.LongType()),
])

#: The state has a row per posting; RocksDB keeps it on disk, where the default store keeps all of it in memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Set how a stream that starts now keeps its state, and put the session's own settings back afterwards."""
    before = {x: spark.conf.get(x, None) for x in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def newest_loads(loads: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per posting its newest load, as ``version``; over a stream, of all loads seen so far.

    A version has ``loaded_at`` and the given columns, by default all.

    Rows equal in posting and ``loaded_at`` are copies, so the columns after ``loaded_at`` decide nothing.
    """
    columns = columns or [x for x in LEDGER.names if x not in ("posting_id", "loaded_at")]
    return loads.groupBy("posting_id").agg(F.max(F.struct("loaded_at", *columns)).alias("version"))


def actual_rows(postings: DataFrame, sign: int) -> DataFrame:
    """What postings add to the actuals (``sign`` 1) or take from them (-1)."""
    rows = postings.select("version.*").where(F.col("level1").isin(*lg.REPORT_CLASSES)).withColumn("flow", lg.flow_of_class())
    return rows.select(
        "entity_id", F.year("posting_date").alias("year_num"), F.month("posting_date").alias("month_num"),
        "flow", lg.report_group(F.col("flow"), F.col("level3"), F.col("level4")).alias("grp"),
        (F.col("amount") * sign).cast(TOTAL).alias("actual"), F.lit(sign).cast("long").alias("postings"))


def summed(cells: DataFrame) -> DataFrame:
    """Changes added up per cell."""
    return cells.groupBy(*CELL_KEYS).agg(F.sum("actual").cast(TOTAL).alias("actual"), F.sum("postings").alias("postings"))


class MaintainedLedger:
    """What a ledger stream keeps in the folder ``root``: its checkpoint, and the changes of the actuals by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.checkpoint, self.cells = f"{self.root}/checkpoint", f"{self.root}/cells"

    def _held(self, **options: int) -> DataFrame:
        """The newest load of each posting as the stream's state holds it, by default after the last batch."""
        state = self.spark.read.format("statestore").options(**options).load(self.checkpoint)
        return state.select("key.posting_id", F.col("value.max").alias("version"))

    def current(self) -> DataFrame:
        """One row per posting, the newest load seen, with the columns that the stream keeps.

        Reports can read it with ``BudgetInputs.from_dir(..., current_ledger=path)`` once
        :func:`budgetlens.operators.ledger.write_current_ledger` has written it there.
        """
        if not exists(self.spark, f"{self.checkpoint}/state"):
            return self.spark.createDataFrame([], LEDGER)
        held = self._held().select("posting_id", "version.*")
        return held.select(*[x for x in LEDGER.names if x in held.columns])

    def changes(self) -> DataFrame:
        """The changes of every batch, with its number."""
        if not exists(self.spark, self.cells):
            return self.spark.createDataFrame([], CELLS)
        return self.spark.read.schema(CELLS).parquet(self.cells)

    def actuals(self) -> DataFrame:
        """Actuals per cell; a cell left without postings disappears."""
        return summed(self.changes()).where("postings > 0")

    def take(self, newest: DataFrame, batch: int) -> None:
        """Write the changes that one batch makes to the actuals, replacing those of an earlier try.

        ``newest`` has the postings of the batch with their newest loads. What the state held of them before leaves
        the actuals; a posting that did not change leaves and enters the same cell.
        """
        if not batch:
            return self._write(summed(actual_rows(newest, 1)), batch)
        newest = newest.select(F.col("posting_id").alias("_id"), "version").persist()
        try:
            newest.count()  # Once it is held, its size is known, and a small batch is sent to the state instead of shuffling that.
            former = self._held(batchId=batch - 1).join(newest.select("_id"), F.col("posting_id").eqNullSafe(F.col("_id")), "left_semi")
            changes = summed(actual_rows(former, -1).unionByName(actual_rows(newest, 1)))
            self._write(changes.where("actual != 0 OR postings != 0"), batch)
        finally:
            newest.unpersist()

    def _write(self, cells: DataFrame, batch: int) -> None:
        cells.write.mode("overwrite").parquet(f"{self.cells}/batch={batch}")


def run_ledger_stream(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                      after_batch: Callable[[MaintainedLedger, int], Any] | None = None, columns: list[str] | None = None) -> MaintainedLedger:
    """Process every ledger load file present in ``source_dir`` and stop (an ``availableNow`` run).

    Run it again later, with the same ``root``, to take in the files added since; schedule it to
    keep the actuals current. ``after_batch`` is called once the actuals hold a batch; if it
    fails, the batch is run again. Where only the actuals are needed, ``columns`` can be
    ``ACTUALS_FROM``: the state is then smaller and quicker to write. Later runs must name the same.
    """
    ledger = MaintainedLedger(spark, root)

    def take(newest: DataFrame, batch: int) -> None:
        ledger.take(newest, batch)
        if after_batch:
            after_batch(ledger, batch)

    reader = spark.readStream.schema(LEDGER).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with _state_settings(spark):
        query = (newest_loads(reader.parquet(source_dir), columns).writeStream.foreachBatch(take).outputMode("update")
                 .option("checkpointLocation", ledger.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return ledger
