"""Parsing, validation, flattening and profiling of JSON match documents."""
