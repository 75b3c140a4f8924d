"""Text normalisation used to match contacts loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def email_key(email: Column) -> Column:
    """An email with surrounding white space removed and letters lower-cased."""
    return F.lower(strip_edges(email))
