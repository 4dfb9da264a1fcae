"""SQL equivalents of the ``tables`` plans."""

INPUT_TABLE = "SELECT * FROM filings"
STORED_TABLE = "SELECT * FROM tag_defs"
PARTITION_BY_RELEASE = "SELECT * FROM facts"
