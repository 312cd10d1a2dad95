"""Structured Streaming jobs over landing folders, resumable through checkpoints."""
