"""Machine learning jobs for logs: classification, forecasting, anomaly scoring and text mining."""
