"""Spark jobs that compute indicators from price bars, then train and evaluate buy/sell models."""

__version__ = "0.1.0"
