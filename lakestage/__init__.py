"""Staging tabular datasets between the layers of a data lake, on Spark."""
