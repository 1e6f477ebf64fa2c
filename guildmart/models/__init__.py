"""Segmentation, prediction and recommendation models trained on warehouse data."""
