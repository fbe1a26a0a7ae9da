"""Tables updated incrementally from the run feed with Structured Streaming."""
