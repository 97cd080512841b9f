"""DataFrame operators over record logs and derived tables."""
