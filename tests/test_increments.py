"""Relations brought up to date line by line equal those built in full.  All lines are made up for the tests."""

import random
from decimal import Decimal
from salestar.operators import customers, fact, orders
from tests.fixtures import staging_from


def random_lines(rng, first, n):
    pick = lambda *values: rng.choice(values)
    rows = []
    for i in range(first, first + n):
        price = Decimal(rng.randrange(0, 5))
        sold = rng.random() < 0.8
        day = pick(None, "2024-02-29", f"{rng.randrange(2021, 2025)}-0{rng.randrange(1, 9)}-1{rng.randrange(10)} 10:00:0{rng.randrange(10)}")
        customer = pick(None, "walk-in", "walk-in.0", "unknown", str(rng.randrange(12)))
        rows.append((i, pick(None, f"o{rng.randrange(25)}"), day, customer, pick(None, "N", "S", f"new{first}"), pick(None, "P", "Q"),
                     pick(None, f"k{rng.randrange(8)}"), pick(None, "A", "B", "unknown", f"c{first}"), pick(None, Decimal(4)), price, pick(None, Decimal(1)), int(sold), -int(not sold)))
    return rows


def same(got, want):
    rows = lambda df: sorted(map(repr, (tuple(r) for r in df.select(*want.columns).collect())))
    return rows(got) == rows(want)


def test_profile_changes_need_few_full_profiles(spark, monkeypatch):
    """Changes between two states of the lines equal those between full profiles, which few customers need."""
    rng, changes = random.Random(3), []
    before = random_lines(rng, 1, 150)
    for k, line in enumerate(random_lines(rng, 1, 12)):
        # Half of the changes leave the revenue as it was: another store, or another day of the same month.
        old = before[k]
        moved = (*old[:2], old[2] and old[2][:8] + "28 10:00:00", *old[3:4], "moved", *old[5:])
        changes.append(moved if k % 2 else line)
    after = changes + before[len(changes):]
    days = [orders.order_days(fact.sales_fact(staging_from(spark, rows))) for rows in (before, after)]
    touched = staging_from(spark, [*before[: len(changes)], *[(r[0] + 1000, *r[1:]) for r in changes]])
    changed = fact.add_customer(touched).select("order_id", "customer_id").distinct()
    want = customers.profile_changes(*(customers.ProfileParts(d).profile() for d in days))
    compared, profile = [], customers.ProfileParts.profile
    monkeypatch.setattr(customers.ProfileParts, "profile", lambda parts: compared.append(parts.days) or profile(parts))
    got = customers.profile_changes_between(*days, changed)
    assert same(got, want) and want.count() > 3
    everyone = days[0].select("customer_id").distinct().count()
    assert [d.select("customer_id").distinct().count() < everyone for d in compared] == [True, True]
