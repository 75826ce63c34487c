"""Sales jobs: ``reports`` on the sales table, ``files`` for CSV ingestion and export, and ``models``."""
