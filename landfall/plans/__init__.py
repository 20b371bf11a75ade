"""Runs and jobs: the landing layout, the ledger, loads, readers and reports."""
