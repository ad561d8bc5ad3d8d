"""Structured Streaming jobs. Each takes its source, target and checkpoint (`progress`) locations as arguments."""
