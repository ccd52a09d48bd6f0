"""Structured Streaming jobs: file arrival processing, windowed totals, stream upserts and de-duplication."""
