"""Column-level building blocks: time parsing, ids, rule lists, rounding."""
