"""Readers and writers: raw exports, clean-line CSV folders and the star tables."""
