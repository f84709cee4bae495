"""Queries over a lake root and the whole batch jobs."""
