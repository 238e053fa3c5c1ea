"""Input sources: landed tables, delivered workbooks and CSV files, and report specs."""
