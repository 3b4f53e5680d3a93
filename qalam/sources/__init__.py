"""Sources and sinks: declared-schema table readers, Parquet and JSON Lines I/O."""

from qalam.sources.tables import (
    corpus_rows, inbox_lines, predictions, read_table, stopwords, table_path, wide_abstracts,
)

__all__ = [
    "corpus_rows", "inbox_lines", "predictions", "read_table", "stopwords", "table_path",
    "wide_abstracts",
]
