"""Multivariate models that score a reading on all of its features."""
