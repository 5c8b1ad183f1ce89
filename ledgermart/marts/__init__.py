"""Data marts defined as pure DataFrame transformations. Persistence is handled by ``jobs``."""
