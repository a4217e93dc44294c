"""Change and repair reports over the catalogue topics, on messages made up for the tests."""

from __future__ import annotations

from canopy.plans import catalog
from tests.helpers import write_topics


def test_price_history(spark, tmp_path):
    def offer(price, currency='"EUR"', stock="5", key='"p"'):
        return f'{{"id": {key}, "parentIds": [], "price": {price}, "currency": {currency}, "stock": {stock}}}'

    products = [
        (1, offer("12.50")),
        (2, offer("12.5")),  # the same number
        (3, offer("13")),
        (4, "not JSON"),
        (5, offer("13", stock="5.5")),  # not a whole number, so null
        (6, offer("13", stock="-2")),
        (7, offer("13", currency="null", stock="-2")),
        (8, offer('"13"', currency="null", stock="-2")),  # a text isn't a price
        (9, offer("1", key='"q"')),
        (10, '{"id": "p", "parentIds": null}'),
    ]
    rows = catalog.product_price_history(spark, write_topics(spark, str(tmp_path), [(0, {"id": "a"})], products)).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in rows) == [
        (3, "p", 12.5, 13.0, "EUR", "EUR", 5, 5),
        (5, "p", 13.0, 13.0, "EUR", "EUR", 5, None),
        (6, "p", 13.0, 13.0, "EUR", "EUR", None, -2),
        (7, "p", 13.0, 13.0, "EUR", None, -2, -2),
        (8, "p", 13.0, None, None, None, -2, -2),
        (10, "p", None, None, None, None, -2, None),
    ]


def test_parent_repairs(spark, tmp_path):
    nodes = [
        (1, {"id": "Shoes"}),
        (2, {"id": "shoes "}),
        (3, {"id": "boots", "parentId": "SHOES"}),
        (4, {"id": "lost", "parentId": "nowhere"}),
        (5, {"id": "hats", "parentId": "Shoes"}),
    ]
    products = [
        (6, {"id": "p", "parentIds": ["HATS"]}),  # replaced below
        (7, {"id": "p", "parentIds": ["\tSHOES", "\tSHOES", "SHOES", "hats"]}),
        (8, {"id": "q", "parentIds": ["SHOES", "BOOTS", "LOST"]}),  # those two have no path to a root
        (9, {"id": "r", "parentIds": None}),
    ]
    rows = catalog.parent_repairs(spark, write_topics(spark, str(tmp_path), nodes, products)).collect()
    assert sorted(map(tuple, rows)) == [
        ("\tSHOES", "Shoes", 0, 1),
        ("\tSHOES", "shoes ", 0, 1),
        ("SHOES", "Shoes", 1, 2),
        ("SHOES", "shoes ", 1, 2),
    ]
