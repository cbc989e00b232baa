"""Machine states and identities."""
