"""Provenance expressions: the country a delivered file belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def country_from_path(c: str | Column = "source_file") -> Column:
    """First two characters of the file's base name (``/x/USvideos.csv`` -> ``US``)."""
    path = F.col(c) if isinstance(c, str) else c
    return F.substring(F.substring_index(path, "/", -1), 1, 2)
