"""Reading the incident tables and exports, and writing result tables."""
