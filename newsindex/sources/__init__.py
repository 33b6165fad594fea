"""Readers of feed tables and raw archives, and sinks."""
