"""Geospatial operators on plain columns.

A point is a `lon` and a `lat` in degrees. A region's `geom` is an array of polygons, each an array
of rings (the shell, then its holes), each an array of points. Edges are straight in degrees, and
none crosses longitude 180.
"""
