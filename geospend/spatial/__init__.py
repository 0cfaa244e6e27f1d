"""Spatial joins and polygon processing, implemented as grid-cell equi-joins over nested arrays."""
