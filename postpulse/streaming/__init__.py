"""Structured Streaming: post sources and sinks, the scoring stream, running counts
and de-duplication."""
