"""Reusable DataFrame operations for building jobs."""
