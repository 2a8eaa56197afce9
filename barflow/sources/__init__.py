"""Readers and writers for input tables, bar tables, CSV folders and reports."""
