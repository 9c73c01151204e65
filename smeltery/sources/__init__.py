"""Readers and writers for input datasets, landing files, deliveries and stored tables."""
