"""Readers and writers for input tables, files, topics, web services and persisted tables."""
