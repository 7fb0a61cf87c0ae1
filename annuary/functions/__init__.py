"""Column expressions: lenient parsing, strict JSON, comparisons and UTC time."""
