"""Multi-step jobs that write their results: loading, merging, reporting, repairing and training."""
