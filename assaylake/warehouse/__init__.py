"""Warehouse layer: a typed star schema, staging tables and JDBC reporting tables."""
