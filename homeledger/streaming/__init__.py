"""Structured Streaming versions of the consumer and producer jobs."""
