"""Column expressions: text parsing, labels and geodesic distance."""
