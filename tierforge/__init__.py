"""Build per-entity features from transaction ledgers and predict ordinal tiers with PySpark."""

__version__ = "0.1.0"
