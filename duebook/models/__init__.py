"""Loan portfolio models: probability estimation, fixed-rule validation and anomaly detection."""
