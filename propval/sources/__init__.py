"""Declared schemas, readers and writers of the input and output tables."""
