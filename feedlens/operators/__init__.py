"""The metrics, one module per theme; each takes the activity table (or a result derived from it)."""
