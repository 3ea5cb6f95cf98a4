"""Metrics over any scored table: threshold curves, areas, confusion tables,
regression errors. Each takes column names, so any score column works."""
