from tierwise.plans import suggestions
from tierwise.plans.layers import Layers


def slip(a, b):
    """Distance of two texts if it is 0 or 1, by trying every slip."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return 1 if len(differ) == 1 or swapped else None
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else None


def plain(text):
    return "".join(c.upper() if c.isascii() else c for c in text.strip(" "))


def test_every_number_within_one_slip_is_suggested(spark):
    # Made-up numbers, several of them damaged.
    numbers = ["CU0012", "CU0021", "CU012", " cu0012", "", "A", "ÄB", "AÄB", "CU00012", "XY", "YX", "aab", "aba"]
    df = spark.createDataFrame([(n,) for n in numbers], "cst_key string")
    cids = spark.createDataFrame([(n,) for n in [*numbers, "CU0013 ", "B"]], "cid string")
    found = {(r.cid, r.cst_key): r.distance for r in suggestions.suggest(cids, df).collect()}
    expected = {(a, b): slip(plain(a), plain(b)) for a in [*numbers, "CU0013 ", "B"] for b in numbers}
    assert found == {pair: d for pair, d in expected.items() if d is not None}


def test_suggestions_over_the_tables(spark, odd):
    b = Layers(spark, odd)
    keys = {r.cst_key for r in b.crm_cust_info.collect()}
    expected = set()
    for table in ("erp_loc_a101", "erp_cust_az12"):
        cids = {r.cid for r in b.silver(table).collect()}
        for cid in cids - keys:
            near = [(slip(plain(cid), plain(k)), k in cids, k) for k in keys]
            near = sorted(n for n in near if n[0] is not None)
            expected |= {(table, cid, i + 1, k, d, taken) for i, (d, taken, k) in enumerate(near)}
    assert {tuple(r) for r in suggestions.suggest_customer_numbers(spark, odd).collect()} == expected and expected
