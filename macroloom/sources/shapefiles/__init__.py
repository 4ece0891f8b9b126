"""Polygon shapefile reader. `layers` is the Spark job; the other modules do low-level decoding."""
