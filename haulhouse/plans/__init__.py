"""Business logic as DataFrame transformations that do not write lakehouse tables."""
