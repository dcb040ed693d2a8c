"""Continuous loads: claims and encounters arriving as streams."""
