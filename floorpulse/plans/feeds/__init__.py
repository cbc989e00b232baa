"""Feed quality."""
