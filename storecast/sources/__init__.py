"""Readers for input tables and raw deliveries, and storage for results."""
