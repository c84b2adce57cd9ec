"""Datasets and files: the lake, landing folders with drifting headers, file listings, literal tables."""
