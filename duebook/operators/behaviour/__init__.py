"""Analyses of borrower payment behaviour over time, for the collections team."""
