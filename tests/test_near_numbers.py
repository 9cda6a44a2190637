"""Likely customers of mistyped numbers, compared with trying every pair on made-up numbers."""

import random

from strata.plans.near_numbers import nearest_customer_numbers


def one_apart(a, b):
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    changed = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    inserted = len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    return 1 if changed or inserted else None


def test_every_one_character_error_is_found(spark):
    rng = random.Random(9)
    numbers = ["".join(rng.choices("AB1é", k=rng.randint(0, 5))) for _ in range(150)] + ["KC 1", "kc1 ", "KC12", "x" * 300]
    customers = list(enumerate(numbers))
    erp = {"demographics": numbers[:40], "location": numbers[100:]}
    for source, cids in erp.items():
        cids += ["".join(rng.choices("AB1éb ", k=rng.randint(0, 6))) for _ in range(80)] + [" KC1", "x" * 299] * 2

    def key(number):
        return number.upper().rstrip(" ")

    expected = set()
    for source, cids in erp.items():
        known, owned = {key(n) for n in numbers}, {key(c) for c in cids}
        for cid in {c for c in cids if key(c) not in known}:
            plain = cid.upper().replace(" ", "")
            found = [(source, cid, i, n, one_apart(plain, n.upper().replace(" ", ""))) for i, n in customers if key(n) not in owned]
            found = [row for row in found if row[4] is not None]
            fewest = min((row[4] for row in found), default=None)
            expected |= {row for row in found if row[4] == fewest}
    crm = spark.createDataFrame(customers, "cst_id long, cst_key string")
    tables = [spark.createDataFrame([(c,) for c in cids], "cid string") for cids in erp.values()]
    got = [tuple(r) for r in nearest_customer_numbers(crm, *tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {row[4] for row in expected} == {0, 1}
