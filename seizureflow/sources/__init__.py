"""Readers of the input tables and the landing job."""
