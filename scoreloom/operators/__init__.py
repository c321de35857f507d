"""Reusable DataFrame transformations for any table with a compatible schema."""
