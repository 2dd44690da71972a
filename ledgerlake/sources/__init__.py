"""Feed definitions and readers for landed data and stored tables."""
