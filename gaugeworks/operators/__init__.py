"""Skew-tolerant DataFrame operators that Spark lacks. None requires all rows for a key to fit in a single task."""
