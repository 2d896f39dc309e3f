"""Prediction and clustering models trained on the normalized tables."""
