"""Structured Streaming jobs.

Each run processes the data that has arrived since the previous run and then stops, so jobs can run on
any schedule. None uses a watermark, because late data must never be dropped.
"""
