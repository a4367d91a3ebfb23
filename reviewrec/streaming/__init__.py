"""Structured Streaming: message channels and the streaming jobs that read and answer them."""
