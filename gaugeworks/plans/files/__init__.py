"""Whole-file processing: stored text files and downloads."""
