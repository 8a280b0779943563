"""Machine learning jobs on the logs: classification, clustering, anomaly scoring and forecasting."""
