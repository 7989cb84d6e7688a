"""Monitoring of the fixed scorecard: calibration, discrimination and input drift."""
