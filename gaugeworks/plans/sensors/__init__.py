"""Home climate sensor pipelines that turn CSV exports and topic messages into tables and reports."""
