"""Data sources: web feeds, message topics, CSV folders and archived datasets."""
