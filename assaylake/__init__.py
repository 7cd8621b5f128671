"""A Spark lakehouse for hospital laboratory results and pharmacy stock reports."""
