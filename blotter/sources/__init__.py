"""Readers for input tables, output folders, zipped or plain CSV uploads and control messages."""
