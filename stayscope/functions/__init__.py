"""Column-level building blocks: SQL expression helpers, bands, intervals and p-values."""
