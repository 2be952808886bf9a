"""Structured Streaming queries that incrementally update warehouse tables as files arrive."""
