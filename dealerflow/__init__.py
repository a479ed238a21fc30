"""Validation, enrichment and reporting of car-dealer data feeds on Spark."""

__version__ = "0.1.0"
