"""Readers of recorded API responses, fetched pages and external systems."""
