"""Classification, segmentation, forecasts and anomaly scores."""
