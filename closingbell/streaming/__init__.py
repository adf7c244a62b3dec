"""Structured Streaming jobs that incrementally update the warehouse as new files arrive."""
