"""Segmentation, forecasting and recommendation models trained on purchase data."""
