"""Readers: Parquet tables, text lines, landed feed files and their typed parsers."""
from tally.sources.tables import read_table, work_dir

__all__ = [
    "read_table",
    "work_dir",
]
