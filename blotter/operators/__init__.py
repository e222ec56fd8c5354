"""Reusable building blocks: counting and ordering, series, calendars, spatial lookup, sketches."""
