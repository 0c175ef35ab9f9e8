"""Comparison of loan default definitions and the resulting default rates."""
