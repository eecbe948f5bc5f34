"""Structured Streaming jobs that keep raw tables and aggregates current."""
