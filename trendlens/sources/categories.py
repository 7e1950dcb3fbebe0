"""The category dimension: each country's list of category ids and names.

Lists arrive as nested records (``items[].id``, ``items[].snippet.title``).
They are flattened into ``(country, category_id, category_name)``; ids that
are not decimal integers are dropped, and when an id repeats within one
country's list the item listed first wins. Names are kept exactly: two ids
may share a name, and some names are in the country's language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def category_dimension(category_lists: DataFrame) -> DataFrame:
    """Flatten nested lists into one row per country and category id."""
    items = category_lists.select(
        "country", F.posexplode("items").alias("position", "item")
    ).select(
        "country",
        "position",
        F.col("item.id").alias("id_text"),
        F.col("item.snippet.title").alias("category_name"),
    )
    items = items.filter(F.col("id_text").rlike(r"^[+-]?[0-9]+$")).withColumn(
        "category_id", F.expr("try_cast(id_text AS int)")
    ).filter(F.col("category_id").isNotNull())
    first = items.groupBy("country", "category_id").agg(
        F.min(F.struct("position", "category_name")).alias("first_item")
    )
    return first.select("country", "category_id", F.col("first_item.category_name").alias("category_name"))


def name_categories(
    df: DataFrame,
    dimension: DataFrame,
    country_col: str = "country",
    category_col: str = "category_id",
    name_col: str = "category_name",
) -> DataFrame:
    """Add ``name_col``: the dimension's name for (country, category id), else Unknown.

    The dimension holds at most one row per country and category id, a small
    reference list that does not grow with the snapshots, so it is broadcast
    and the join never shuffles the fact side.
    """
    dim = dimension.select(
        F.col("country").alias("_dim_country"),
        F.col("category_id").alias("_dim_category"),
        F.col("category_name").alias("_dim_name"),
    )
    joined = df.join(
        F.broadcast(dim),
        (F.col(country_col) == F.col("_dim_country")) & (F.col(category_col) == F.col("_dim_category")),
        "left",
    )
    return joined.withColumn(name_col, F.coalesce(F.col("_dim_name"), F.lit(UNKNOWN))).drop(
        "_dim_country", "_dim_category", "_dim_name"
    )
