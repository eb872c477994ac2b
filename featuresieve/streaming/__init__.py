"""Structured Streaming jobs that apply a completed feature selection to incoming data."""
