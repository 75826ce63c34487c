"""Inventory operators for products with unique SKUs, stock records and sales.

Deletes do not cascade: a deleted product's stock record and sales are retained. Stock can go negative.
"""
