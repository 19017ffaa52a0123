"""Marketplace jobs composed from the generic operators."""
