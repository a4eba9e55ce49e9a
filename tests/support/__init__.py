"""Shared test fixtures, synthetic data and brute-force reference implementations."""
