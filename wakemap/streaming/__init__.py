"""Structured Streaming jobs that incrementally update stores and maps as data arrives."""
