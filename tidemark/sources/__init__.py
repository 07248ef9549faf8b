"""Readers of landed data and the lake the jobs write to."""
