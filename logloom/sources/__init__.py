"""Readers for the raw inputs: text lines, message envelopes and dimensions."""

from logloom.sources.lines import read_lines, read_table

__all__ = ["read_lines", "read_table"]
