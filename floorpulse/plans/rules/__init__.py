"""Rule tables, whitelists and hashes."""
