"""Readers and writers for input tables, the warehouse, CSV price files and YAML configuration."""
