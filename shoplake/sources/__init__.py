"""Readers for message topics, offset commits and external SQL databases."""
