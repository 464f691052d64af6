"""Structured Streaming jobs: continuous trip ingest, hourly pickup counts and
metric alerts.  Every job keeps its progress in a checkpoint folder the caller
owns, so stopping and restarting resumes without losing or repeating rows."""
