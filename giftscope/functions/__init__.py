"""Column expressions: tracking codes, the reporting calendar and formatting."""
