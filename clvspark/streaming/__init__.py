"""Incremental jobs: Structured Streaming over the sheets and a day-by-day
upsert of per-customer purchase state."""
