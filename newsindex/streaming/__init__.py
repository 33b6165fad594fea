"""Incremental upkeep of daily series over arriving files."""
