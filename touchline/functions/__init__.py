"""Column expressions for IDs, display text, match results and HTML page structure."""
