"""Reusable DataFrame operators: activity table, roll-ups, windows, skew-safe top-n and percentiles."""
