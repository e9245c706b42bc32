"""Text helpers shared by the argument and time parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware ((?U) makes \s match
# tabs, newlines, no-break and other Unicode spaces, not only ASCII).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(c, _EDGE_SPACE, "")
