"""Structured Streaming jobs: bronze, silver and gold kept current as files land."""
