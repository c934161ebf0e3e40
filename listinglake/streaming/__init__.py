"""Streaming jobs that incrementally process feed responses, CSV lines and record updates."""
