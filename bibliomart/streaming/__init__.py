"""Streaming jobs that read a landing directory and keep output tables up to date across restarts."""
