"""Ingest, audit and analyse mobile ad-revenue reports on Spark."""
