"""Column expressions for geometry, projection, binning and error metrics."""
