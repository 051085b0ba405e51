"""Structured Streaming jobs and exactly-once sinks."""
