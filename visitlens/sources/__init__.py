"""Schemas and readers: history tables, JSON lines, message dumps, request logs."""
