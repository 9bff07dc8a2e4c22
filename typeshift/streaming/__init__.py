"""Streaming migrations built on the batch operators."""
