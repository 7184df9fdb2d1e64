"""Readers for stored tables and raw file directories."""
