"""Readers of the pipeline inputs, batch and streaming."""
