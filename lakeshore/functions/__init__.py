"""Column-level building blocks: validation rules, date parts, rounding."""
