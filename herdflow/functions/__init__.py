"""Column expressions for time arithmetic, text parsing, naming and range validation."""
