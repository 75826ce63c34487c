"""Office records built from console entries: expenses, contacts, grades and a lending library."""
