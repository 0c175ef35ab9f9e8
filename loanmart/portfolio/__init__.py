"""Loan histories and portfolio-level credit-risk reports."""
