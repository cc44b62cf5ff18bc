"""Spatial analysis of incidents by beat, street block, grid cell and proximity."""
