"""Structured Streaming jobs over a feed of posts landing as files, and their sinks."""
