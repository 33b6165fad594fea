"""Column functions over raw feed text."""
