"""Statistical models trained on the sensor and container data."""
