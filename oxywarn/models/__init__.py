"""Classifiers and training routines that avoid leakage from held-out cases."""
