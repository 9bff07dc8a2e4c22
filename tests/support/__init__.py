"""Test data and brute-force reference implementations used to verify the jobs."""
