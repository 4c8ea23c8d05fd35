"""Column expressions: text parsing, map projections and ring geometry."""
