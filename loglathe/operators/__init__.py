"""Reusable DataFrame transformations designed to handle heavy key skew."""
