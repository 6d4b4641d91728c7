"""Referring to columns by their exact names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """The top-level column called ``name``, even when the name holds dots,
    spaces or back-ticks (which Spark would otherwise parse)."""
    return F.col("`" + name.replace("`", "``") + "`")
