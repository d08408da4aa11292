"""Serve forecast requests using the ensemble configured for each asset."""
