"""Classifier that predicts whether a forklift is loaded from position, motion and time features."""
