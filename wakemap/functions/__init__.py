"""Column expressions for map geometry, time and colour."""
