"""Ordered arrays built from unordered aggregates.

``collect_list`` promises no order, so children are gathered as structs whose
leading fields form the sort key, sorted with ``array_sort`` and then reduced
to the output fields with ``transform``. Keys are encoded so that ascending
struct order gives the wanted order: descending integers are bitwise-negated
(which cannot overflow), dates and timestamps go through their epoch numbers,
and "nulls last" adds a leading null flag (false sorts before true).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc(c: str | Column) -> list[Column]:
    """Ascending, nulls last."""
    v = _col(c)
    return [v.isNull(), v]


def desc_long(c: str | Column) -> list[Column]:
    """Descending integers, nulls last."""
    v = _col(c)
    return [v.isNull(), F.bitwise_not(v.cast("long"))]


def desc_double(c: str | Column) -> list[Column]:
    """Descending doubles, nulls last."""
    v = _col(c)
    return [v.isNull(), -v]


def desc_date(c: str | Column) -> list[Column]:
    """Descending dates, nulls last."""
    v = _col(c)
    return [v.isNull(), F.bitwise_not(F.unix_date(v).cast("long"))]


def desc_timestamp(c: str | Column) -> list[Column]:
    """Descending timestamps, nulls last."""
    v = _col(c)
    return [v.isNull(), F.bitwise_not(F.unix_micros(v))]


def sorted_struct_array(
    keys: Sequence[Column], fields: dict[str, Column]
) -> tuple[Column, Callable[[Column], Column]]:
    """Return ``(element, finish)`` for an ordered ``collect_list``.

    ``element`` is the struct to collect; ``finish(collected)`` sorts the
    collected array by ``keys`` and keeps only ``fields`` in each element,
    in the given order and with the given names.
    """
    key_fields = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    value_fields = [c.alias(name) for name, c in fields.items()]
    element = F.struct(*key_fields, *value_fields)

    def finish(collected: Column) -> Column:
        ordered = F.array_sort(collected)
        return F.transform(ordered, lambda e: F.struct(*[e[name].alias(name) for name in fields]))

    return element, finish


# Columns ordered descending when breaking ties (running totals: the larger
# total is the later reading); every other column ascending. Nulls last.
_DESCENDING = {"views", "likes", "dislikes", "comment_count"}


def tie_break(*columns: str) -> list[Column]:
    """A final order over ``columns`` for rows equal on every stated key.

    Only the columns a result carries need to take part, so a pick never
    reads a wide column (such as the description) just to break a tie.
    """
    return [F.col(c).desc_nulls_last() if c in _DESCENDING else F.col(c).asc_nulls_last() for c in columns]


def tie_break_sql(*columns: str) -> str:
    """``tie_break`` as an ORDER BY fragment (DuckDB)."""
    return ", ".join(f"{c} DESC NULLS LAST" if c in _DESCENDING else f"{c} NULLS LAST" for c in columns)
