"""Readers and writers: input tables, the XML dump, flat review files and language resources."""
