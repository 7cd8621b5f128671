"""Data quality gate and reports on dropped, duplicate, late and invalid records."""
