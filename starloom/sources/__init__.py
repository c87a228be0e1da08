"""Readers for raw tables, CSV files and ZIP archives."""
