"""Scheduled jobs: the daily run, model builds and warehouse maintenance."""
