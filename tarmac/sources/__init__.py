"""Readers and writers for text files, Parquet tables and the archives built from them."""
