"""DataFrame operators of the budget report: ledger, plan, forecast, reconciliation and reports."""
