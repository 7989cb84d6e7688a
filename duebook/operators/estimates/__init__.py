"""Estimates with error bounds: sketches for large portfolios, bootstrapping for small groups."""
