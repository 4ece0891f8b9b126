"""Text and vector search queries."""
