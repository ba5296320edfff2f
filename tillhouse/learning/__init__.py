"""Prediction and segmentation with Spark ML. Models train on historical data and score later data."""
