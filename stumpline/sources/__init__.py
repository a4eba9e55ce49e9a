"""Reading raw input and stored tables, and writing results."""
