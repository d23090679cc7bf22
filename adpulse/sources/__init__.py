"""Readers and writers: Parquet tables, raw text logs, dictionaries, JSON
answers, relational tables and the dated stores."""
