"""Bronze layer: raw source records stored as strings, with lineage and load history."""
