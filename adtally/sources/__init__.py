"""Readers for platform responses and report files, and for CSV staging and archives."""
