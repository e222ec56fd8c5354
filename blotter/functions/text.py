"""Slices of the raw date and time text, as the SQL and row-function forms cut them.

These keep the text behaviour on purpose: ``7:05`` slices to ``7:`` and splits
to ``7``. Use :mod:`blotter.functions.parsing` for typed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_text(text: Column | str, pos: int, length: int) -> Column:
    """1-based slice of ``length`` characters; past the end gives what exists."""
    return F.substring(_col(text), pos, length)


def slice_tail(text: Column | str, pos: int) -> Column:
    """1-based slice from ``pos`` to the end."""
    return F.substr(_col(text), F.lit(pos))


def month_text(date_text: Column | str) -> Column:
    """Characters 1-2 of the date text."""
    return slice_text(date_text, 1, 2)


def month_day_text(date_text: Column | str) -> Column:
    """Characters 1-5 of the date text (``MM/dd``)."""
    return slice_text(date_text, 1, 5)


def year_text(date_text: Column | str) -> Column:
    """Characters 7-10 of the date text."""
    return slice_text(date_text, 7, 4)


def year_tail_text(date_text: Column | str) -> Column:
    """The date text from character 7 to the end."""
    return slice_tail(date_text, 7)


def hour_text(time_text: Column | str) -> Column:
    """Characters 1-2 of the time text."""
    return slice_text(time_text, 1, 2)


def hour_label(time_text: Column | str) -> Column:
    """Time text up to the first colon; the whole text when there is none."""
    return F.substring_index(_col(time_text), ":", 1)


def _field(text: Column, n: int) -> Column:
    return F.split_part(text, F.lit("/"), F.lit(n))


def year_value(date_text: Column | str) -> Column:
    """Third ``/`` field of the date text as an integer; null when missing or not a number."""
    return F.nullif(_field(_col(date_text), 3), F.lit("")).try_cast("int")


def month_label(date_text: Column | str) -> Column:
    """First and third ``/`` fields joined by a slash (``12/2017``); null when either is empty."""
    text = _col(date_text)
    first, third = _field(text, 1), _field(text, 3)
    return F.when((first != "") & (third != ""), F.concat(first, F.lit("/"), third))
