"""Streaming jobs that keep a mart current as raw rows arrive."""
