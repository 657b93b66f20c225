"""Reusable relational operators built from DataFrame calls."""
