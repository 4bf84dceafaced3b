"""Structured Streaming jobs over file uploads and the live order feed."""
