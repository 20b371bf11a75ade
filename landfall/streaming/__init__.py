"""Structured Streaming jobs: continuous landing, current-state folding, ledger monitoring."""
