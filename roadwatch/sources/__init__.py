"""Readers and writers for the raw file formats."""
