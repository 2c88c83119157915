"""Statistical models: driver ratings, tyre degradation, predictions, driving style clusters and anomaly detection."""
