"""Structured Streaming jobs: the polling service and the change feed consumers."""
