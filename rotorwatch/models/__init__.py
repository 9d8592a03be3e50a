"""Models trained on the log for baselines, anomaly detection, forecasts and failure prediction."""
