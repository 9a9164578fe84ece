"""Readers for the input tables and the message log."""
