"""Test helpers: independent AES routines, a row-by-row reference model, and synthetic stores."""
