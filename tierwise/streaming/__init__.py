"""Structured Streaming jobs: landing ingest, running totals, de-duplication,
incremental silver loads and customer upserts."""
