"""Readers for the catalogue, its CDC tables and the legacy loader's state."""
