"""Inventory jobs: ``maintenance`` of the product, stock and sales tables, and ``reports`` on them."""
