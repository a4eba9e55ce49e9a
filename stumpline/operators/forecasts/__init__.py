"""Models trained on historical matches. Each module builds training examples, fits a model and makes predictions."""
