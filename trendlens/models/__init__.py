"""Models trained and applied with Spark ML: category from text, engagement clusters, forecasts."""
