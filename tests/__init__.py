"""Tests for the library. Sample tables are read from the folder in ``TEST_DATA_DIR``."""
