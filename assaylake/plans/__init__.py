"""Pipelines that process multiple lakehouse layers in one Spark application."""
