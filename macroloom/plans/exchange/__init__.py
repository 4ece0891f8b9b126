"""Exchange-rate queries."""
