"""Portfolio default analysis by segment and over time."""
