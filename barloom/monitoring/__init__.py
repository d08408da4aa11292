"""Evaluation of stored predictions against actual closes, and fitting of ensemble blends."""
