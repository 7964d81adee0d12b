"""Utilities shared by the text operators."""
