"""Forecasting, risk scoring and segmentation models trained on the feed."""
