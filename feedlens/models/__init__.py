"""MLlib models trained on per-user and per-week features derived from the logs."""
