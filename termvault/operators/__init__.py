"""DataFrame-to-DataFrame operators over the cell grid, staged rows and the serving store."""
