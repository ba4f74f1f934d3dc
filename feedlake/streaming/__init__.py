"""Event parsing, lake ingestion and windowed stream metrics."""
