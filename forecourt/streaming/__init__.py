"""Structured Streaming jobs that update the data lake and its monitors as files arrive."""
