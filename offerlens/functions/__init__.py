"""Column expressions for timestamps, fixed-point decimals, CSV text and market labels."""
