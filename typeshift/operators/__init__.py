"""DataFrame transformations, one for each operation that a migration can apply to a table.

Operators return new DataFrames, leave unmatched rows unchanged, and pass unknown columns through.
Names are matched exactly, and null never matches.
"""
