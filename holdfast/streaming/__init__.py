"""Structured Streaming jobs over file sources.

These jobs must not drop late data, which rules out watermarks, and streaming state without a
watermark would grow unbounded. They store their state in tables instead: each micro-batch writes
its changes under its batch number, so a batch replayed after a restart is applied exactly once.
"""
