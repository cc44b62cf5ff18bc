"""Sketches and sampling for queries whose exact result would require shuffling the full export."""
