"""Readers and writers for the tables, stores and folders used by the jobs."""
