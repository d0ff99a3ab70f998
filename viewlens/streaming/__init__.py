"""Structured Streaming over the viewing topic: message parsing, segment counts, running lift and sinks."""
