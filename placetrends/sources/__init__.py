"""Readers for the input tables, the JSON feed ingest, and file sinks."""
