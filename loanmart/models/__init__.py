"""Default risk models trained on the data mart, and unsupervised clickstream analysis."""
