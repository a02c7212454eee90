"""Identity resolution: determine which lead records belong to the same person."""
