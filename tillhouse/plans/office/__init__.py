"""Office jobs: ``expenses``, the ``lending`` library, and ``records`` of contacts, grades and weather."""
