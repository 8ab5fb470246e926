"""Job plans computed from metadata only, without reading payloads."""
