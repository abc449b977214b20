"""Reusable DataFrame -> DataFrame steps of the fleet jobs."""
