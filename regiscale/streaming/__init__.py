"""Structured Streaming jobs that update results incrementally as input files arrive."""
