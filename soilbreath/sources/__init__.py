"""Readers and writers for Parquet archives, folders of text files and stored result tables."""
