"""Relational operators shared by the layer jobs."""
