"""Daily market data on Spark: from quote-service responses to indicators and dashboard datasets."""
