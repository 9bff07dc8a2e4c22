"""End-to-end migrations that apply a mapping to all tables in a repository, with an audit record."""
