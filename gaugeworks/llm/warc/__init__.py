"""Read and write web archives (WARC 1.1, ISO 28500)."""

from gaugeworks.llm.warc.pages import read_archived_pages, read_warc, write_pages
from gaugeworks.llm.warc.source import WarcDataSource

__all__ = ["WarcDataSource", "read_archived_pages", "read_warc", "write_pages"]
