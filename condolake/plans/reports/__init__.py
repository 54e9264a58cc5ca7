"""Business reports over the database export."""
