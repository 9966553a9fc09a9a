"""Models fitted to the readings: trends, baselines, forecasts, clusters and risk scores."""
