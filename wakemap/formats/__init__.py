"""Byte layouts that tasks read and write: WKB lines, PNG, GeoTIFF and vector tiles."""
