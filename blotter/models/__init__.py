"""Prediction, forecasting and clustering models trained on incident data. All use the original, unshifted dates."""
