"""Column expressions: text clean-up, calendar parsing, geometry and keyword rules."""
