"""Column expressions for names, descriptors, key material and AES-GCM."""
