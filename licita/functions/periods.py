"""Calendar parts and the period labels the archive is laid out by."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(ts) -> dict[str, Column]:
    """Year, quarter ((month-1)/3+1), month and day of a timestamp or date."""
    t = _col(ts)
    return {
        "anio": F.year(t),
        "trimestre": F.quarter(t),
        "mes": F.month(t),
        "dia": F.dayofmonth(t),
    }


def half_of_year(ts) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(_col(ts)) <= 6, F.lit(1)).otherwise(F.lit(2))


def quarter_label(ts) -> Column:
    """Label such as ``2025_Q1``."""
    t = _col(ts)
    return F.format_string("%d_Q%d", F.year(t), F.quarter(t))


def semester_label(ts) -> Column:
    """Label such as ``2025_S2``."""
    t = _col(ts)
    return F.format_string("%d_S%d", F.year(t), half_of_year(t))
