"""Data sources for snapshots, logs and registries, and storage for results."""
