"""Structured Streaming jobs.

Each job processes all available input and then returns. Checkpoints are stored in the warehouse, so the
next run resumes where the previous one stopped, whether it succeeded or failed.
"""
