"""DataFrame operators: landing filters and audit columns, per-key reductions, sketches."""
