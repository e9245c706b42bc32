"""Month keys.

Layers and results name a month ``YYYY_MM``; raw files and users often write
``YYYY-MM``. Both forms are accepted everywhere and converted without
validation, so malformed text passes through and shows up downstream as a
month with no data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.functions.text import strip_space

DEFAULT_MONTH = "2015_01"


def underscore_month(c: Column) -> Column:
    """``YYYY-MM`` -> ``YYYY_MM`` (every ASCII '-' becomes '_')."""
    return F.translate(c, "-", "_")


def month_forms(c: Column, default: str = DEFAULT_MONTH) -> tuple[Column, Column]:
    """Underscore and dash forms of a typed month argument.

    White space around the text is removed and NULL means ``default``. Text
    holding an underscore is taken as the underscore form; otherwise ASCII
    dashes are turned into underscores. Other dash characters are kept.
    """
    s = F.coalesce(strip_space(c), F.lit(default))
    has_underscore = F.instr(s, "_") > 0
    month_u = F.when(has_underscore, s).otherwise(F.translate(s, "-", "_"))
    month_d = F.when(has_underscore, F.translate(s, "_", "-")).otherwise(s)
    return month_u, month_d


def normalise_month(month: str) -> str:
    """Python form of :func:`month_forms` for job parameters: the ``YYYY_MM`` key."""
    s = month.strip()
    return s if "_" in s else s.replace("-", "_")


def dash_month(month: str) -> str:
    """``YYYY_MM`` or ``YYYY-MM`` -> ``YYYY-MM``."""
    s = month.strip()
    return s.replace("_", "-") if "_" in s else s
