"""Calendar attributes for the time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendamart.functions.classes import map_to_group

# Southern hemisphere seasons, in Portuguese, mapped to month numbers.
SEASONS = {
    "Verão": (12, 1, 2),
    "Outono": (3, 4, 5),
    "Inverno": (6, 7, 8),
    "Primavera": (9, 10, 11),
}


def season(date_col: Column) -> Column:
    """Return the Brazilian season for a date."""
    return map_to_group(F.month(date_col), SEASONS)


def month_name(date_col: Column) -> Column:
    """Return the full English month name, regardless of the system locale."""
    return F.date_format(date_col, "MMMM")


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return a date's calendar columns by name. Weekdays range from 0 (Monday) to 6 (Sunday)."""
    return {
        "day_of_week": F.weekday(date_col),
        "day_name": F.date_format(date_col, "EEEE"),
        "day_of_month": F.dayofmonth(date_col),
        "month_num": F.month(date_col),
        "month_name": month_name(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
        "is_weekend": F.weekday(date_col) >= 5,
        "season_brazil": season(date_col),
    }
