"""Declared schemas, readers and writers of the scorecard's tables."""
