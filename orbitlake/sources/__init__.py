"""Readers for landed payloads and stored tables, and keyed table sinks."""
