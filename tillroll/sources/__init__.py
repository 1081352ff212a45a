"""Readers and writers: typed tables, landed CSV text, files, synthetic data, SQL tables."""
