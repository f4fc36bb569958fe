"""Readers and writers: raw marketplace tables, CSV reports and stored stages."""
