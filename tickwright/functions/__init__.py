"""Column expressions: exact arithmetic, time, strict JSON, indicator formulas and scoring."""
