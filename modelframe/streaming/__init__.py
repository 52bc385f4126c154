"""Structured Streaming versions of the operators, safe to stop and restart."""
