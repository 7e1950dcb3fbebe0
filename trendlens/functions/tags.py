"""Tag expressions.

A row's tags are one pipe-separated string whose items may be wrapped in
double quotes. Items keep their case, inner and outer spaces, repeats and
empty items; only the double quotes at either end are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tag string that stands for "no tags", and what null tags become.
NO_TAGS = "[none]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_quotes(item: Column) -> Column:
    """Remove every double quote at either end (a character trim, no regex)."""
    return F.btrim(item, F.lit('"'))


def tag_items(c: str | Column = "tags") -> Column:
    """Tag items in order; a null tag string becomes the single item ``[none]``."""
    tags = F.coalesce(_col(c), F.lit(NO_TAGS))
    return F.transform(F.split(tags, r"\|", -1), _strip_quotes)


def clean_tag_items(c: str | Column = "tags") -> Column:
    """Tag items for graph work: null tags, empty items and ``[none]`` give none."""
    items = F.transform(F.split(_col(c), r"\|", -1), _strip_quotes)
    kept = F.filter(items, lambda t: (t != F.lit("")) & (t != F.lit(NO_TAGS)))
    return F.coalesce(kept, F.array().cast("array<string>"))
