"""Stream-processing jobs: ingestion, per-day counts and online velocity features."""
