"""Star schema warehouse: source staging, merging, auditing and repair."""
