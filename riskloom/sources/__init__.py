"""Readers for application data and writers for job output."""
