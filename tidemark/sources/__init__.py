"""Readers, cleaners and writers for the raw market tables."""
