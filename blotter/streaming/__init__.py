"""Structured Streaming jobs that incrementally update tables from incidents, changes, uploads and messages."""
