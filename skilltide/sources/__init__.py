"""Readers and writers: input directories, the landing zone, Parquet tables and scratch space."""
