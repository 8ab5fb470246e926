"""Bulk client-side encryption, key rotation and key audits for object stores, on Spark."""

__version__ = "0.1.0"
