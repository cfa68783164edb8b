"""Readers and writers: the feed table, minute JSON files, airports, JSON export, JDBC."""
