"""Fetching JSON from unreliable web services."""
