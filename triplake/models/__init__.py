"""Prediction and scoring models trained on historical data."""
