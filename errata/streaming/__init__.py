"""Structured Streaming jobs (``jobs``) and the exactly-once changelog sink (``sinks``)."""
