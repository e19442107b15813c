"""Ingestion and real-time metrics with Structured Streaming.

Each function returns a ``DataStreamWriter``; the caller sets the trigger and checkpoint location.
Reports are restated weeks later, so no watermarks are used and late rows are never dropped.
All sinks are idempotent, so replaying a batch is safe.
"""
