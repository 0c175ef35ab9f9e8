"""Additional point-in-time features, plus statistics for feature monitoring and selection."""
