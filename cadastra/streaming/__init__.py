"""Structured Streaming jobs: ingest extract files as they arrive, keep each
party once across batches, and keep case seizure labels current.

Every job checkpoints its progress, so a stopped job restarts where it left
off without losing or duplicating rows.  ``run_until_caught_up`` processes
whatever input exists and stops (the ``availableNow`` trigger)."""
