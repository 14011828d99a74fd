"""Named jobs, for the command line and for running every job in a test."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from budgetlens.plans import jobs, publish
from budgetlens.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "actuals_by_group_month": jobs.actuals_by_group_month,
    "map_plan": jobs.map_plan,
    "forecast_cells": jobs.forecast_cells,
    "reconcile_cells": jobs.reconcile_cells,
    "budget_report": publish.budget_report,
    "budget_report_by_entity": publish.budget_report_by_entity,
    "report_publish": publish.report_publish,
    "reconcile_keep_duplicates": jobs.reconcile_keep_duplicates,
    "actual_revenue": jobs.actual_revenue,
    "final_value_branches": jobs.final_value_branches,
    "cube_period_aggregate": jobs.cube_period_aggregate,
    "cube_slice": jobs.cube_slice,
    "resolve_actual_first": jobs.resolve_actual_first,
    "remaining_projection": jobs.remaining_projection,
    "coerce_month_values": jobs.coerce_month_values,
    "forecast_month_numbers": jobs.forecast_month_numbers,
    "unmapped_plan_natures": jobs.unmapped_plan_natures,
    "mapping_conflicts": jobs.mapping_conflicts,
    "near_duplicate_group_labels": jobs.near_duplicate_group_labels,
    "net_zero_cells": jobs.net_zero_cells,
    "cube_vs_plan_check": jobs.cube_vs_plan_check,
    "plan_by_unit_action": jobs.plan_by_unit_action,
    "forecast_accuracy": jobs.forecast_accuracy,
    "posting_amount_quantiles": jobs.posting_amount_quantiles,
    "approx_distinct_postings": jobs.approx_distinct_postings,
    "entity_surplus_deficit": jobs.entity_surplus_deficit,
    "entity_report_matrices": jobs.entity_report_matrices,
    "cell_drilldown": jobs.cell_drilldown,
    "actual_expense": jobs.actual_expense,
    "ledger_year_extract": jobs.ledger_year_extract,
    "forecast_ingest": publish.ingest_forecast,
    "mapping_ingest": publish.ingest_mapping,
    "plan_ingest": publish.ingest_plan,
    "ledger_merge": stream_jobs.ledger_merge,
    "ledger_stream_actuals": stream_jobs.ledger_stream_actuals,
    "learned_month_forecast": jobs.learned_month_forecast,
    "cube_export_ingest": jobs.cube_export_ingest,
    "actuals_as_of": jobs.actuals_as_of,
    "late_postings": jobs.late_postings,
    "ledger_exclusion_audit": jobs.ledger_exclusion_audit,
    "surplus_deficit": jobs.surplus_deficit,
    "kpi_totals": jobs.kpi_totals,
    "report_matrix_revenue": jobs.report_matrix_revenue,
    "report_matrix_expense": jobs.report_matrix_expense,
    "report_matrix_summary": jobs.report_matrix_summary,
    "display_table": jobs.display_table,
    "kpi_display": jobs.kpi_display,
    "format_compact": jobs.format_compact_amounts,
    "format_currency": jobs.format_currency_amounts,
    "normalize_group_keys": jobs.normalize_group_keys,
    "year_over_year_actuals": jobs.year_over_year_actuals,
    "execution_rate": jobs.execution_rate,
    "plan_snapshot_diff": jobs.plan_snapshot_diff,
    "forecast_coverage": jobs.forecast_coverage,
    "duplicate_key_audit": jobs.duplicate_key_audit,
    "account_hierarchy_rollup": jobs.account_hierarchy_rollup,
    "ytd_running_totals": jobs.ytd_running_totals,
    "top_variance_groups": jobs.top_variance_groups,
    "entity_kpi_totals": jobs.entity_kpi_totals,
    "kpi_by_cutoff": jobs.kpi_by_cutoff,
    "monthly_totals": jobs.monthly_totals,
    "group_period_totals": jobs.group_period_totals,
    "plan_lines": jobs.plan_lines,
    "plan_execution_by_unit": jobs.plan_execution_by_unit,
    "missing_group_suggestions": jobs.missing_group_suggestions,
    "forecast_csv_ingest": publish.ingest_forecast_csv,
    "mapping_csv_ingest": publish.ingest_mapping_csv,
    "report_publish_history": publish.report_publish_history,
    "report_preview_history": jobs.report_preview_history,
    "unmapped_nature_suggestions": jobs.unmapped_nature_suggestions,
    "cube_period_aggregate_by_entity_range": jobs.cube_period_aggregate_by_entity_range,
    "budget_report_from_csv": publish.budget_report_from_csv,
    "variance_drivers": publish.variance_drivers,
    "reversal_pairs": publish.reversal_pairs,
    "unusual_postings": publish.unusual_postings,
    "plan_spread_to_months": publish.plan_spread_to_months,
    "live_report_all_years": stream_jobs.live_report_all_years,
    "report_tie_out": jobs.report_tie_out,
    "year_end_deficit_risk": jobs.year_end_deficit_risk,
    "projection_backtest": publish.projection_backtest,
}
