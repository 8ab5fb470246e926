"""Read-only audits of the store, its keys, its manifests and its version history."""
