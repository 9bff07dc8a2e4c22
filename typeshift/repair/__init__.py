"""Repairs that prepare stored rows for migration. Each repair is published as a new snapshot."""
