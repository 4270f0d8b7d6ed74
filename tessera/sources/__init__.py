"""Readers for the input tables and the formats the jobs exchange."""
