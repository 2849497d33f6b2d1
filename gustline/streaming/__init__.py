"""Streaming jobs that update tables as readings arrive and resume from checkpoints."""
