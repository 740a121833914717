"""Structured Streaming forms of the jobs: file and queue ingest, windowed
counts with watermarks, keyed state with timers, idempotent sinks."""
