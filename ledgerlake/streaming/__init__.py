"""Structured Streaming drivers for the bronze and silver loads."""
