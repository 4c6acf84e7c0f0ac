"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations, which hold the logic, and jobs that apply
them to the input tables in a data directory.
"""
