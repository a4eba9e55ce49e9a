"""Structured Streaming jobs that incrementally update tables as documents, balls and wickets arrive.

No job sets a watermark, so late corrections and balls are never dropped. Each job checkpoints alongside its
output, so restarting it on the same location resumes it, and a replayed batch is never applied twice.
"""
