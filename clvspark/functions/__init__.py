"""Column expressions: time arithmetic, exact rounding, special functions and
the BG/NBD and Gamma-Gamma formulas."""
