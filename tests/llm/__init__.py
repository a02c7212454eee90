"""Tests for the corpus operators. All texts, people, addresses and numbers are synthetic."""
