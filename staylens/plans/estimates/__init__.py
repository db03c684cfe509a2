"""Estimates with documented error bounds, computed from bounded-size sketches."""
