"""Readers and writers for warehouse tables, provider payloads, CSV, shapefiles and exports."""
