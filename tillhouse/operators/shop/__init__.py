"""Shop operators for the catalog, stock, carts, orders and payments.

A product is listed if the catalog has a row of kind ``product`` for it.
"""
