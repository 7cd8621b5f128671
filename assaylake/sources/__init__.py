"""Readers and writers for source files, folders, stored tables and databases."""
