"""Column expressions shared by all jobs: dates, tags, paths and ordering keys."""

from trendlens.functions.dates import (
    list_day,
    list_day_text_key,
    month_end,
    month_start,
    slice_start,
    week_end,
    week_start,
)
from trendlens.functions.paths import country_from_path
from trendlens.functions.tags import clean_tag_items, tag_items
from trendlens.functions.ordering import sorted_struct_array

__all__ = [
    "list_day",
    "list_day_text_key",
    "month_end",
    "month_start",
    "slice_start",
    "week_end",
    "week_start",
    "country_from_path",
    "clean_tag_items",
    "tag_items",
    "sorted_struct_array",
]
