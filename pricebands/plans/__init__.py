"""Whole jobs: the band report, its stages, and the named queries over a folder of tables."""
