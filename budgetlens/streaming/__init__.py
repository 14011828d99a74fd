"""Incremental maintenance of the current ledger and of actuals from a stream of ledger loads."""
