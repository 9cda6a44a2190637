"""People registered twice: compared with all pairs of customers."""

import datetime as dt
import itertools

from strata import jobs
from strata.plans.duplicate_customers import find_duplicate_customers


def near(a, b):
    """Equal, or equal after one character is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[start:] == b[start + 1:] or a[start + 1:] == b[start + 1:]


def expected(rows):
    """Groups from all pairs that share a birthdate, merged until nothing changes."""
    born = {}
    for r in rows:
        first, last = (" ".join((n or "").lower().split()) for n in (r.first_name, r.last_name))
        if r.birthdate and first and last:
            born.setdefault(r.birthdate, set()).add((r.customer_id, f"{first} {last}"))
    group = {r.customer_id: r.customer_id for r in rows}
    links = [(a, b) for people in born.values() for (a, x), (b, y) in itertools.combinations(people, 2) if a != b and near(x, y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {(c, group[c]) for pair in links for c in pair}


def test_equals_all_pairs(spark, odd_dir):
    found = [tuple(r) for r in jobs.find_duplicate_customers(spark, odd_dir).collect()]
    customers = jobs.dim_customers(spark, odd_dir).collect()
    assert len(found) == len(set(found)) > 0
    assert set(found) == expected(customers)


def test_made_up_people(spark):
    day, other = dt.date(1980, 2, 3), dt.date(1981, 2, 3)
    people = [
        (9, "Ann", "Lee", day), (4, " ANN ", "Lee", day),  # equal but for case and white space
        (5, "Anna", "Lee", day), (6, "Anna", "Leo", day), (7, "Anna", "Leo", other),  # a chain, and the same name on two days
        (8, "Anna", "Leo", None), (10, None, "Lee", day), (11, " ", "Lee", day),
        (12, "Zoé", "Ray", other), (13, "Zoe", "Ray", other), (13, "Zoe", "Ray", day),  # accents count as a change
        (14, "Bo", "\U0001f600x", day), (15, "Bo", "x", day), (16, "Bo", "xyz", day),
    ]
    df = spark.createDataFrame(people, "customer_id long, first_name string, last_name string, birthdate date")
    found = {tuple(r) for r in find_duplicate_customers(df).collect()}
    assert found == {(4, 4), (5, 4), (6, 4), (9, 4), (12, 12), (13, 12), (14, 14), (15, 14)}
    assert found == expected(df.collect())
    assert find_duplicate_customers(df.limit(0)).count() == 0
