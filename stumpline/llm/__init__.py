"""Prepare LLM training data from raw text: extraction, filtering, deduplication and sequence packing."""

from stumpline.scale.workers import pickle_module_by_value

pickle_module_by_value(__name__)
