"""Readers for dump lines, hashtag-count files and lookups."""
