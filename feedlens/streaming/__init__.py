"""Incremental versions of the metrics, kept current as log rows arrive."""
