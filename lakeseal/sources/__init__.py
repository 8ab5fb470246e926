"""Readers and writers for manifests, secrets, object tables and file trees."""
