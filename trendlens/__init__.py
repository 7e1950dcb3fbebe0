"""Spark analytics over daily ranked-video lists.

The package turns per-country daily snapshots of trending videos into
reports: the longest-listed videos with their history, weekly category
popularity, the most used tags per period, the top channels by views and by
days listed, and the best like-to-dislike ratios per category, together with
the loads, quality checks, streams and models around them.

Every public function maps DataFrames to lazy DataFrames; Spark plans and
runs the work. Nothing passes through the driver except scalars Spark folds
into plans (such as the first list day used to anchor N-day slices).
"""

__version__ = "0.1.0"
