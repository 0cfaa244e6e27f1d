"""Readers that load published files and stored tables into DataFrames."""
