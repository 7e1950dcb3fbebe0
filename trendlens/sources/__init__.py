"""Readers for the delivered tables and files, and the validated snapshot view."""

from trendlens.sources.tables import read_table
from trendlens.sources.snapshots import SNAPSHOT_COLUMNS, valid_snapshots, with_derived
from trendlens.sources.categories import category_dimension, name_categories

__all__ = [
    "read_table",
    "SNAPSHOT_COLUMNS",
    "valid_snapshots",
    "with_derived",
    "category_dimension",
    "name_categories",
]
