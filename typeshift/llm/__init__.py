"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take DataFrames and select only the columns they need, so extra columns never cause name
collisions. ``jobs`` runs each operator on a directory of tables. See this package's README.md.
"""
