"""Streaming: Structured Streaming jobs for arriving logs and API requests."""
