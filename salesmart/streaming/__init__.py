"""Structured Streaming loads over purchases as they arrive."""
