"""DataFrame operators: detection, summaries, statistics and presentation."""
