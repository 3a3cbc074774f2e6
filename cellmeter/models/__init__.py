"""Models for prediction, forecasting, segmentation and network planning."""
