"""Readers for record logs, commit logs and landed response files."""
