"""Library test suite. Set `TEST_DATA_DIR` to the folder that contains the sample tables."""
