"""Structured Streaming jobs over an inbox folder of JSON Lines files."""
