"""Structured Streaming over arriving count rows and uploaded workbooks."""
