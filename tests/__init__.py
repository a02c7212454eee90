"""Tests for the eventlake library."""
