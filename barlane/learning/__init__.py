"""Spark ML models trained on bars."""
