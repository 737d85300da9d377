"""Readers for the tables the jobs take as input."""

from hyperspread.sources.csv import incidence_from_csv, read_csv, read_latin1_texts, read_text_sets
from hyperspread.sources.split_files import read_split_files
from hyperspread.sources.tables import read_table, table_path

__all__ = ["incidence_from_csv", "read_csv", "read_latin1_texts", "read_split_files", "read_table", "read_text_sets", "table_path"]
