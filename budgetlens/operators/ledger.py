"""Ledger operators: the current version of each posting and the actuals built on it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetlens.functions.keys import normalize_key
from budgetlens.schemas import LEDGER, TOTAL

# Account classes of level 1 that make up each flow, compared exactly (case and spaces matter).
REVENUE_CLASSES = ("RECEITAS", "RECEITAS EXCLUSIVAS DO ORÇAMENTO")
EXPENSE_CLASSES = ("DESPESAS", "DESPESAS EXCLUSIVAS DO ORÇAMENTO")
REPORT_CLASSES = REVENUE_CLASSES + EXPENSE_CLASSES

# Revenue relabel: upper-cased level-4 account -> reporting group that replaces level 3.
REVENUE_GROUP_OVERRIDES = {"CONTRIBUIÇÃO DE ASSOCIADOS(CA)": "CONTRIBUIÇÃO DE ASSOCIADOS (CA)"}


def current_postings(ledger: DataFrame, where: Column | None = None,
                     columns: Sequence[str] | None = None, resolved: bool = False) -> DataFrame:
    """One row per posting: its load with the latest ``loaded_at``, optionally only within a scope.

    The newest ``loaded_at`` per posting comes from two narrow columns of the
    whole ledger (a hash aggregate that combines map-side). The rows in scope
    (``where`` reaches the scan as a pushed filter) are made distinct first,
    which collapses copies of one load inside each map task, so even a posting
    copied millions of times shuffles a handful of rows; they are then
    semi-joined to the newest loads. A posting whose newest load falls out of
    scope is therefore dropped even when older loads are in it. ``columns``
    limits the output, so later steps shuffle only what they use. Rows equal in
    ``posting_id`` and ``loaded_at`` are copies, equal in every column.

    ``resolved=True`` declares that ``ledger`` already holds one row per posting
    (the maintained current ledger, see :func:`write_current_ledger`), so only
    the scope and the columns apply.
    """
    cols = list(columns) if columns else list(ledger.columns)
    scoped = ledger if where is None else ledger.where(where)
    if resolved:
        return scoped.select(*cols)
    need = list(dict.fromkeys(["posting_id", "loaded_at", *cols]))
    newest = ledger.groupBy(F.col("posting_id").alias("_newest_id")).agg(
        F.max("loaded_at").alias("_newest_load"))
    match = (F.col("posting_id") == F.col("_newest_id")) & (F.col("loaded_at") == F.col("_newest_load"))
    return scoped.select(*need).distinct().join(newest, match, "left_semi").select(*cols)


def current_postings_as_of(ledger: DataFrame, instant: dt.datetime | Column, where: Column | None = None,
                           columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of each posting as the warehouse knew it at ``instant``."""
    at = instant if isinstance(instant, Column) else F.lit(instant)
    return current_postings(ledger.where(F.col("loaded_at") <= at), where, columns)


def in_year(date_col: Column | str, year: int) -> Column:
    """``date_col`` falls in calendar year ``year``, written as a range so it reaches the scan."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def flow_of_class(level1: Column | str = "level1") -> Column:
    """'revenue' or 'expense' for the exact report classes, null for anything else."""
    c = F.col(level1) if isinstance(level1, str) else level1
    return (F.when(c.isin(*REVENUE_CLASSES), F.lit("revenue"))
            .when(c.isin(*EXPENSE_CLASSES), F.lit("expense")))


def _override_lookup(overrides: dict[str, str]) -> Column | None:
    if not overrides:
        return None
    return F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])


def report_postings(current: DataFrame, year: int) -> DataFrame:
    """Current postings of one year in the four report classes, with their ``flow``."""
    return (current.where(in_year("posting_date", year) & F.col("level1").isin(*REPORT_CLASSES))
            .withColumn("flow", flow_of_class()))


def report_group(flow: Column, level3: Column, level4: Column,
                 overrides: dict[str, str] = REVENUE_GROUP_OVERRIDES) -> Column:
    """Reporting group of a posting: the revenue relabel of its account, else ``K(level3)``."""
    lookup = _override_lookup(overrides)
    grp = normalize_key(level3)
    if lookup is None:
        return grp
    relabel = F.when(flow == "revenue", F.try_element_at(lookup, F.upper(level4)))
    return F.coalesce(relabel, grp)


def actuals(ledger: DataFrame, year: int, by: Sequence[str] = (),
            overrides: dict[str, str] = REVENUE_GROUP_OVERRIDES, resolved: bool = False,
            summed: bool = True) -> DataFrame:
    """Actuals per ``(*by, flow, grp, month_num)`` of one year from the current postings of ``ledger``.

    ``postings`` counts the current postings behind each cell. With
    ``summed=False`` a cell may span several rows (one per stored spelling).
    """
    return actuals_by_year(ledger, year, year, by, overrides, resolved, summed).drop("year_num")


def years_between(date_col: str, first_year: int | None, last_year: int | None) -> Column:
    """``date_col`` falls in years ``first_year`` to ``last_year`` (None: no bound), as a range that reaches the scan."""
    date = F.col(date_col)
    from_first = date.isNotNull() if first_year is None else date >= F.lit(dt.date(first_year, 1, 1))
    return from_first if last_year is None else from_first & (date < F.lit(dt.date(last_year + 1, 1, 1)))


ACTUAL_COLUMNS = ["posting_date", "level1", "level3", "level4", "amount"]


def actuals_by_year(ledger: DataFrame, first_year: int | None, last_year: int | None, by: Sequence[str] = (),
                    overrides: dict[str, str] = REVENUE_GROUP_OVERRIDES, resolved: bool = False,
                    summed: bool = True) -> DataFrame:
    """Actuals per ``(*by, year_num, flow, grp, month_num)`` for a range of years (None: no bound), in one pass.

    Only current postings of those years and of the report classes are
    resolved (see :func:`current_postings`).

    Postings are first summed by their raw labels (a map-side partial
    aggregate), so key normalisation runs once per distinct label rather than
    once per posting; a second, tiny aggregate merges spellings that normalise
    to the same group. A null ``level3`` is a group of its own.
    """
    by = list(by)
    lookup = _override_lookup(overrides)
    scope = years_between("posting_date", first_year, last_year) & F.col("level1").isin(*REPORT_CLASSES)
    current = current_postings(ledger, scope, [*by, *ACTUAL_COLUMNS], resolved)
    flagged = current.withColumn("flow", flow_of_class())
    relabel = (F.when(F.col("flow") == "revenue", F.try_element_at(lookup, F.upper("level4")))
               if lookup is not None else F.lit(None).cast("string"))
    raw = (flagged.groupBy(*by, F.year("posting_date").alias("year_num"), "flow", "level3",
                           relabel.alias("relabel"), F.month("posting_date").alias("month_num"))
           .agg(F.sum("amount").alias("actual"), F.count(F.lit(1)).alias("postings")))
    keyed = raw.withColumn("grp", F.coalesce(F.col("relabel"), normalize_key("level3")))
    if not summed:
        # One row per raw spelling; a consumer that sums by cell anyway can skip the second grouping.
        return keyed.select(*by, "year_num", "flow", "grp", "month_num", "actual", "postings")
    return (keyed.groupBy(*by, "year_num", "flow", "grp", "month_num")
            .agg(F.sum("actual").cast(TOTAL).alias("actual"),
                 F.sum("postings").alias("postings")))


def actual_revenue_extract(ledger: DataFrame, year: int,
                           overrides: dict[str, str] = REVENUE_GROUP_OVERRIDES, resolved: bool = False) -> DataFrame:
    """Revenue actuals per account, stored group and month, as the ledger extract gives them.

    The group is the relabel of the account or ``upper(level3)`` untrimmed; the
    account is not output, so ``(grp, month_num)`` repeats once per account.
    """
    lookup = _override_lookup(overrides)
    scope = in_year("posting_date", year) & F.col("level1").isin(*REVENUE_CLASSES)
    rows = current_postings(ledger, scope, ACTUAL_COLUMNS, resolved)
    grouped = (rows.groupBy("level4", "level3", F.month("posting_date").alias("month_num"))
               .agg(F.sum("amount").cast(TOTAL).alias("actual")))
    relabel = F.try_element_at(lookup, F.upper("level4")) if lookup is not None else F.lit(None)
    return grouped.select(F.coalesce(relabel, F.upper("level3")).alias("grp"), "month_num", "actual")


def actual_expense_extract(ledger: DataFrame, year: int, resolved: bool = False) -> DataFrame:
    """Expense actuals per stored group spelling and month; ``grp`` is ``upper(level3)`` untrimmed."""
    scope = in_year("posting_date", year) & F.col("level1").isin(*EXPENSE_CLASSES)
    rows = current_postings(ledger, scope, ACTUAL_COLUMNS, resolved)
    grouped = (rows.groupBy("level3", F.month("posting_date").alias("month_num"))
               .agg(F.sum("amount").cast(TOTAL).alias("actual")))
    return grouped.select(F.upper("level3").alias("grp"), "month_num", "actual")


def year_extract(ledger: DataFrame, year: int) -> DataFrame:
    """Every load of one year's report-class postings, unchanged, plus ``flow``.

    Both predicates are plain column comparisons, so they reach the Parquet or
    JDBC scan and only matching row groups are read.
    """
    return report_postings(ledger, year)


def late_postings(ledger: DataFrame, close_days: int = 10) -> DataFrame:
    """Per entity and posting month: current postings, and those loaded after the month's close.

    A posting is late when it reached the warehouse at or after 00:00 UTC of day
    ``close_days + 1`` of the month after its posting month.
    """
    next_month = F.add_months(F.trunc("posting_date", "month"), 1)
    close = F.date_add(next_month, close_days)
    close_ts = F.make_timestamp(F.year(close), F.month(close), F.dayofmonth(close),
                                F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.col("loaded_at") >= close_ts
    current = current_fixed_width(ledger, ["entity_id", "posting_date", "amount"])
    return (current.groupBy("entity_id", F.year("posting_date").alias("year_num"),
                            F.month("posting_date").alias("month_num"))
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count(F.when(late, 1)).alias("late_postings"),
                 F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(TOTAL)
                 .alias("late_amount")))


def exclusion_audit(ledger: DataFrame, year: int) -> DataFrame:
    """How many rows of one year, and how much money, each report rule drops or keeps.

    Each row gets the first matching reason: an extra copy of one load
    (``repeat``), an older load of a posting (``superseded``), a report class
    typed with other case or edge spaces (``class_variant``), any other class
    (``other_class``), a null group (``null_group``), else ``kept``. Which load is
    newest is decided over the whole ledger, as the reports decide it, from
    two narrow columns. Copies are counted by grouping identical loads (a hash
    aggregate that combines map-side), so a load copied many times never
    gathers in one task; the first copy takes the load's reason and the others
    are repeats. Copies of one load share their posting date, so they are all
    in the year or all out of it.
    """
    newest = ledger.groupBy(F.col("posting_id").alias("_newest_id")).agg(F.max("loaded_at").alias("_newest"))
    loads = (ledger.where(in_year("posting_date", year))
             .groupBy("posting_id", "loaded_at", "level1", "level3", "amount")
             .agg(F.count(F.lit(1)).alias("_copies")))
    joined = loads.join(newest, F.col("posting_id") == F.col("_newest_id"), "left")
    upper_classes = [c.upper() for c in REPORT_CLASSES]
    reason = (F.when(F.col("loaded_at") < F.col("_newest"), "superseded")
              .when(~F.col("level1").isin(*REPORT_CLASSES)
                    & normalize_key("level1").isin(*upper_classes), "class_variant")
              .when(~F.col("level1").isin(*REPORT_CLASSES), "other_class")
              .when(F.col("level3").isNull(), "null_group")
              .otherwise("kept"))
    # Both lines of a load come from one row, so the ledger is not read again for the repeats.
    repeats = F.col("_copies") - 1
    lines = F.array(
        F.struct(reason.alias("reason"), F.lit(1).cast("long").alias("rows"), F.col("amount").cast(TOTAL).alias("amount")),
        F.struct(F.lit("repeat").alias("reason"), repeats.alias("rows"), (F.col("amount") * repeats).cast(TOTAL).alias("amount")))
    return (joined.select(F.inline(lines)).where(F.col("rows") > 0).groupBy("reason")
            .agg(F.sum("rows").alias("rows"), F.sum("amount").cast(TOTAL).alias("amount")))


def current_fixed_width(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current postings over the whole ledger for fixed-width columns only (ids, dates, money).

    ``max_by`` per column keeps its buffer fixed-width, so Spark runs it as a
    hash aggregate that combines map-side, with no sort. Copies of the newest
    load are identical, so whichever ``max_by`` meets is the same value.
    """
    return ledger.groupBy("posting_id").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in columns if c not in ("posting_id", "loaded_at")],
        F.max("loaded_at").alias("loaded_at"))


def hierarchy_rollup(ledger: DataFrame, year: int, resolved: bool = False) -> DataFrame:
    """Amounts of one year rolled up the four account levels, with subtotals and a grand total.

    The rows are summed at the finest level first, so the rollup's expansion
    runs over distinct accounts instead of over postings. ``depth`` tells a
    subtotal's null from a stored null.
    """
    levels = ["level1", "level2", "level3", "level4"]
    leaf = (current_postings(ledger, in_year("posting_date", year), [*levels, "amount"], resolved)
            .groupBy(*levels).agg(F.sum("amount").alias("amount")))
    depth = F.lit(4) - sum((F.grouping(c) for c in levels), F.lit(0))
    return (leaf.rollup(*levels)
            .agg(F.sum("amount").cast(TOTAL).alias("amount"), depth.cast("int").alias("depth"))
            .select(*levels, "depth", "amount"))


CURRENT_PARTITIONS = ("posting_year", "posting_month")


def write_current_ledger(current: DataFrame, path: str, balance: bool = True) -> None:
    """Write a current ledger (one row per posting) partitioned by posting year and month.

    Reports then read only the partitions of their year (see
    :func:`read_current_ledger`) and skip resolving loads altogether. With
    ``balance`` the rows are range-partitioned on (posting date, posting id)
    first, so each task writes a contiguous stretch of dates into one or two
    month folders and a busy month or day is still split across tasks. An
    incremental rewrite whose rows mostly come from month folders already
    skips that shuffle.
    """
    rows = current.repartitionByRange("posting_date", "posting_id") if balance else current
    (rows.withColumn("posting_year", F.year("posting_date")).withColumn("posting_month", F.month("posting_date"))
     .write.mode("overwrite").partitionBy(*CURRENT_PARTITIONS).parquet(path))


def read_current_ledger(spark: SparkSession, path: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """The current ledger written by :func:`write_current_ledger`, pruned to a range of posting years.

    Pass the result with ``resolved=True`` to the ledger operators.
    """
    schema = T.StructType(LEDGER.fields + [T.StructField(c, T.IntegerType()) for c in CURRENT_PARTITIONS])
    df = spark.read.schema(schema).parquet(path)
    if first_year is not None:
        df = df.where(F.col("posting_year") >= first_year)
    if last_year is not None:
        df = df.where(F.col("posting_year") <= last_year)
    return df.drop(*CURRENT_PARTITIONS)
