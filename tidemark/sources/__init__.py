"""Readers for landed files and normalisers of landed API payloads into typed rows."""
