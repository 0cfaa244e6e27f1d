"""Summaries over cleaned or district-attributed transactions."""
