"""Forecasting, scoring and segmentation models trained on staged data."""
