"""Distributed primitives that stay balanced under heavy key skew."""
