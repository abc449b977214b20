"""Readers, parsers and sinks for the raw inputs and the published datasets."""
