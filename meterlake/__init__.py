"""Spark pipelines that turn utility meter reading spreadsheets into balances, features and alerts."""

__version__ = "0.1.0"
