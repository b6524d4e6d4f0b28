"""Structured Streaming jobs that incrementally update logs, tables and charts."""
