"""Readers for the raw source tables and extraction of typed rows."""
