"""Markov chain forecasts that assume past transition rates between payment states persist."""
