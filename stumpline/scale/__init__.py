"""Utilities that keep jobs balanced and fault-tolerant on large or skewed data."""
