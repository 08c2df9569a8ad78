"""Reading source extracts and warehouse layers."""
