"""Container metrics: CPU and memory usage from scraped samples."""
