"""Structured Streaming jobs over the online and offline logs."""
