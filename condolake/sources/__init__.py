"""Data sources and storage: message brokers, archives and data lake directories."""
