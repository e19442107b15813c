"""Data quality checks for raw platform responses and loaded tables."""
