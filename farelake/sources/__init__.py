"""Readers for source files, and readers and writers for warehouse datasets."""
