"""Vertex and edge tables for the economic graph, and join-based graph algorithms."""
