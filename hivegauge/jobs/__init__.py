"""Batch jobs that run end to end, from configured inputs to published outputs."""
