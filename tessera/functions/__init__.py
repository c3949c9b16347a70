"""Column-level helpers: text, coercion of dirty values, flags, dates, JSON, PII, SQL functions."""
