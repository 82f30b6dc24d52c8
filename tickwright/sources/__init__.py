"""Input tables, output tables and shared scratch space."""
