"""Column expressions: payload reconciliation, time conversion and text normalisation."""
