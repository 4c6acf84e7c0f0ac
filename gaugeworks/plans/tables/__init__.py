"""The shop's user and customer tables."""
