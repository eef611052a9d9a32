"""Structured Streaming jobs: the main two-output job, watermarked window aggregates and
stream de-duplication of producer re-sends."""
