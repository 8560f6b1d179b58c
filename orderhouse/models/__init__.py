"""Forecasting, prediction, segmentation and recommendation models trained on staged orders."""
