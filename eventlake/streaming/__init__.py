"""Utilities for running Structured Streaming queries and keeping their result tables up to date."""
