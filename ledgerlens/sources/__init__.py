"""Declared schemas and readers for tables, text folders and topics."""
