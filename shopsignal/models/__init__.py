"""Prediction, recommendation and clustering models trained on the stored event history."""
