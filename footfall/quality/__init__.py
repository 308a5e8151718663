"""Data quality checks for uploads, raw tables and the star schema. Inputs are never modified."""
