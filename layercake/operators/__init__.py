"""DataFrame -> DataFrame operators over registration tables."""
