"""Models trained on tracks and density: classification, clustering, anomaly detection and forecasting."""
