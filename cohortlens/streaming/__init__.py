"""Structured Streaming versions of the activity table and the lead counts."""
