"""Structured Streaming forms of the daily load and the seven-day category
counts. Both resume from a checkpoint and end equal to their batch forms."""
