"""Probabilistic sketches for approximate queries over trip history without rescanning it."""
