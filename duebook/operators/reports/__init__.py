"""The ten standard risk reports and their related summaries."""
