"""Transformations of readings. They take and return DataFrames and do not publish tables."""
