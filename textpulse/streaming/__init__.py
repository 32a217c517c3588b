"""Structured Streaming jobs. Their outputs do not depend on row order, batching or restarts."""
