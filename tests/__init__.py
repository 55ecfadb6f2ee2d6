"""Library tests. Sample data is read from the directory set in TEST_DATA_DIR."""
