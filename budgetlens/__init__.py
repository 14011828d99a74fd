"""budgetlens: budget-versus-actuals reporting as Spark DataFrame jobs.

The library reconciles three sources of money per (flow, reporting group, month):
ledger actuals, a budget plan mapped onto reporting groups, and hand-typed
forecasts. It resolves one final value per cell and derives the monthly
surplus or deficit, year-to-date KPIs and pivoted report tables.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst can push filters into the scans,
prune columns and run the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
