"""Layer jobs and the reports built on them."""
