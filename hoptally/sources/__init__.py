"""Readers and writers for input tables, text and CSV files, stored tables and scratch space."""
