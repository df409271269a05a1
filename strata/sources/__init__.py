"""Readers: the landing store (CSV objects or its tabular export) and stored layers."""
