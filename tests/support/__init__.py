"""Synthetic tables and comparison helpers for the tests."""
