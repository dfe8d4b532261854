"""Column expressions: the bank's credit rules, text parsing and number formatting."""
