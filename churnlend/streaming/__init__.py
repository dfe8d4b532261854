"""Structured Streaming jobs: decisions, hourly counts, velocity flags and account state.

Every job checkpoints its progress and writes each micro-batch into its own
partition of the output (replacing it if the batch is replayed), so a job
stopped at any point and restarted gives the same final rows.
"""
