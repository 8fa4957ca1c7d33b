"""Spatial analyses based on county adjacency and county code changes."""
