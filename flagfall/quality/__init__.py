"""Data quality: row-level rules, freshness checks, check history and raw source audits."""
