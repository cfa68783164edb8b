"""Whole jobs: detection over the feed, the daily batch job, archive maintenance."""
