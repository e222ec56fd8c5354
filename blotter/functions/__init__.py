"""Column expressions: typing of raw text, text slices, calendar and spatial tests."""
