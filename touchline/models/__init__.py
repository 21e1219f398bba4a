"""Models trained on match history and captured pages."""
