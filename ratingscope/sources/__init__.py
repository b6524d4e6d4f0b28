"""Readers and writers for tables, CSV deliveries, the feedback log and serving artifacts."""
