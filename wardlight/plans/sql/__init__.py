"""The reports restated for DuckDB in the most direct way, with no regard for scale. The tests compare the two."""
