"""Repairs for bad loads: duplicate roster rows, invalid foreign keys and duplicate matches.

Each repair first computes a compact set of corrections and then applies it to the large tables.
"""
