"""Validated pipeline specifications loaded from configuration files."""
