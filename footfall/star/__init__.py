"""The star schema and the measures and dimensions used by reports."""
