"""Read-only audits of stored tables and pending journal writes."""
