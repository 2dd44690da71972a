"""Master ids against a search through the links, on made-up customers."""

from __future__ import annotations

import random

from ledgerlake.operators.groups import linked_groups
from ledgerlake.plans.customers import known_identifiers, master_customers
from ledgerlake.sources.feeds import FEEDS, FILE_ROW, SOURCE_FILE


def groups_of(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in near:
        todo = [] if start in found else [start]
        members = set(todo)
        while todo:
            todo = [n for m in todo for n in near[m] if n not in members and not members.add(n)]
        found.update(dict.fromkeys(members, frozenset(members)))
    return found


def test_groups_equal_a_search(spark):
    r = random.Random(3)
    chain = [(f"c{k:03}", f"c{k + 1:03}") for k in range(150)]
    star = [("hub", f"s{k}") for k in range(40)]
    loose = [(f"r{r.randint(0, 99)}", f"r{r.randint(0, 99)}") for _ in range(60)]
    links = [*chain, *star, *loose, ("x", "x"), *star[:3]]
    rows = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    want = groups_of([(a, b) for a, b in links if a != b])
    assert sorted(row.member for row in rows) == sorted(want)
    together = {}
    for row in rows:
        assert row.group in want[row.member]
        together.setdefault(row.group, set()).add(row.member)
    assert {frozenset(g) for g in together.values()} == set(want.values())
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_customers_come_together_by_valid_identifiers_only(spark):
    names = FEEDS["customers"].column_names
    rows = [
        ("C5", "111-22-3333", "a@x.com"), ("c1", "bad", " A@X.com "), ("C3", None, "b@x.com"), ("C5", None, "b@x.com"),
        ("C7", "bad", "no mail"), ("C8", "bad", "no mail"), (None, "111-22-3333", "z@x.com"), ("C7", "bad", "no mail"), ("C9", None, "z@x.com"),
    ]
    text = [tuple({"customer_id": c, "tax_identifier": t, "email": e}.get(n) for n in names) + ("f.csv", k) for k, (c, t, e) in enumerate(rows)]
    landed = spark.createDataFrame(text, ", ".join(f"{n} string" for n in names) + f", {SOURCE_FILE} string, {FILE_ROW} long")
    accounts = spark.createDataFrame([("C5",), ("c1",), ("c1",), ("C8",), (None,), ("C0",)], "customer_id string")
    found = {tuple(row) for row in master_customers(known_identifiers(landed), accounts).collect()}
    assert found == {("C3", "C3", 3, 3), ("C5", "C3", 3, 3), ("c1", "C3", 3, 3), ("C7", "C7", 1, 0), ("C8", "C8", 1, 1), ("C9", "C9", 1, 0)}
