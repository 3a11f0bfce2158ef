"""Structured Streaming jobs over change and result feeds (see ``changes``)."""
