"""Customers entered twice, against a comparison of all pairs."""

import random

from sievekit.operators.components import smallest_reachable
from sievekit.operators.persons import consolidate
from sievekit.settings import new_work_dir
from tests.persons_bruteforce import persons
from tests.rows import customer, customers_df


def test_persons_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    names = [None, " ", *{"".join(rng.choices("abé ", k=rng.randint(3, 7))) for _ in range(60)}]
    rows = []
    for key in range(-40, 120):
        name = rng.choice(names)
        mail = rng.choice([None, "", f"{key}@x.test", f" {rng.randint(0, 30)}@X.test"])
        rows.append((key if key else None, name and rng.choice([name, name.upper(), f" {name}"]), mail,
                     rng.choice(["Porto", "porto ", "Faro", None]), rng.choice(["SP", "RJ"]), None))
    rows += rows[:20]
    found = consolidate(customers_df(spark, rows), new_work_dir(spark, "persons_test"))
    want = persons(rows)
    assert sorted(map(tuple, found.collect())) == want
    assert 20 < len({person for _, person, _ in want}) < 140  # some are joined, not all


def test_long_chains_and_hubs_end_at_the_smallest_id(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    hub = [(900, n) for n in range(500, 560)]
    links = spark.createDataFrame([*chain, *hub, (7, 7), (None, 8)], "a bigint, b bigint")
    found = dict(map(tuple, smallest_reachable(links, new_work_dir(spark, "chain_test")).collect()))
    assert found == {**{n: 100 for n in range(101, 161)}, **{n: 500 for n in [*range(501, 560), 900]}}


def test_no_customers_and_lone_customers(spark):
    assert consolidate(customers_df(spark, []), new_work_dir(spark, "persons_none")).count() == 0
    lone = customers_df(spark, [customer(1, "Ana"), customer(2, "Berta")])
    assert sorted(map(tuple, consolidate(lone, new_work_dir(spark, "persons_lone")).collect())) == [(1, 1, 1), (2, 2, 1)]
