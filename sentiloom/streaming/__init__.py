"""Structured Streaming: the micro-batch classifier and its result store."""
