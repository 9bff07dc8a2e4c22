"""Mapping suggestions inferred from stored data, for manual review."""
