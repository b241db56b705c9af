"""Reusable DataFrame operators. None of them collects row-level data."""
