from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

from tests.serial.reading import integer, money, pick, strip


def inventory_forms_replay(data):
    products_by_id = {
        product.product_id: product for product in data.rows("inventory_products")
    }
    products_by_sku = {product.sku: product for product in products_by_id.values()}
    for form in data.log("inventory_forms"):
        product = None if form.kind == "create" else products_by_id.get(form.product_id)
        if form.kind == "create" or (product and form.kind == "update"):
            save(form, product, products_by_sku)
        elif product and form.kind == "delete":
            del products_by_id[product.product_id], products_by_sku[product.sku]
        elif (
            product
            and product.stock_quantity is not None
            and integer(form.quantity) is not None
        ):
            move(form, product)
    for product in products_by_sku.values():
        yield pick(
            product,
            "sku product_id name category cost_price selling_price",
            quantity=product.stock_quantity or 0,
        )


def save(form, product, products_by_sku):
    fields = {name: strip(getattr(form, name)) for name in ("sku", "name", "category")}
    fields |= {
        name: money(getattr(form, name) or "0")
        for name in ("cost_price", "selling_price")
    }
    quantity = integer(form.quantity or "0")
    if None in (quantity, *fields.values()) or not fields["sku"] or not fields["name"]:
        return
    if products_by_sku.get(fields["sku"], product) is not product:
        return
    if product:
        del products_by_sku[product.sku]
    product = product or SimpleNamespace(product_id=None, stock_quantity=quantity)
    vars(product).update(fields)
    products_by_sku[product.sku] = product


def move(form, product):
    quantity = integer(form.quantity)
    if form.kind == "set":
        product.stock_quantity = quantity
    elif form.kind == "adjust":
        product.stock_quantity += quantity
    elif form.kind == "sale" and money(form.unit_price) is not None:
        product.stock_quantity -= quantity


def inventory_stock_cover(data):
    forms = data.log("inventory_forms")
    forms_by_product = defaultdict(list)
    dates = [form.ts.toordinal() for form in forms]
    period = range(min(dates), max(dates) + 1) if dates else ()
    for form in forms:
        forms_by_product[form.product_id].append(form)
    for product in data.rows("inventory_products"):
        if product.stock_quantity is None or any(
            form.kind == "delete" for form in forms_by_product[product.product_id]
        ):
            continue
        closing_stock, units_sold = dict.fromkeys(period, product.stock_quantity), 0
        for form in forms_by_product[product.product_id]:
            is_sale = form.kind == "sale" and money(form.unit_price) is not None
            if (is_sale or form.kind in ("set", "adjust")) and integer(
                form.quantity
            ) is not None:
                move(form, product)
                units_sold += is_sale * integer(form.quantity)
                closing_stock |= {
                    day: product.stock_quantity
                    for day in period
                    if day >= form.ts.toordinal()
                }
        stockout_mask = "".join(
            "x" if level <= 0 else " " for level in closing_stock.values()
        )
        yield pick(
            product,
            "product_id",
            quantity=product.stock_quantity,
            units_sold=units_sold,
        ) | {
            "stockout_days": stockout_mask.count("x"),
            "longest_stockout": max(map(len, stockout_mask.split()), default=0),
            "days_of_cover": (
                max(product.stock_quantity, 0) * len(period) / units_sold
                if units_sold > 0
                else None
            ),
        }
