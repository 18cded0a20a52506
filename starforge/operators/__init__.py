"""Reusable table operators: ``DataFrame -> DataFrame`` building blocks."""
