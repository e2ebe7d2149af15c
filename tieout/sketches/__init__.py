"""Sketch-based approximate queries, for when a full run is too slow or not yet warranted."""
