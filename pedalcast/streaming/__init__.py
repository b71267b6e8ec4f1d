"""Structured Streaming entry points that incrementally update tables as new files arrive."""
