"""Geospatial analysis: map layers, local competition and supply gaps."""
