"""Date expressions: entry dates, arrival times, fiscal years."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_entry_date(s) -> Column:
    """Date of a coded entry: ``y-M-d`` when the text has a hyphen, else ``d.M.yyyy``.

    Day and month take one or two digits; impossible dates and any other text
    give NULL (the caller decides whether that rejects the row).
    """
    s = _col(s)
    return F.when(s.contains("-"), F.try_to_date(s, "yyyy-M-d")).otherwise(
        F.try_to_date(s, "d.M.yyyy")
    )


def parse_dotted_timestamp(s) -> Column:
    """Local arrival time written as ``d.M.yyyy H:mm``."""
    return F.try_to_timestamp(_col(s), F.lit("d.M.yyyy H:mm")).cast("timestamp_ntz")


def year_bounds(year: int) -> tuple[Column, Column]:
    """First and last day of a calendar year, as date literals."""
    return F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31))


def format_date(d, style: str = "dotted") -> Column:
    """``dd.MM.yyyy`` (dotted) or ``yyyy-MM-dd`` (iso)."""
    return F.date_format(_col(d), "dd.MM.yyyy" if style == "dotted" else "yyyy-MM-dd")


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def lenient_date_format(fmt: str) -> str:
    """A parse pattern in which day and month numbers accept one or two digits; month names (``MMM``) stay."""
    return re.sub(r"(?<!d)dd(?!d)", "d", re.sub(r"(?<!M)MM(?!M)", "M", fmt))
