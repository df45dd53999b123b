"""Account rings against a plain union of accounts, and the rules' figures
against the flags they count."""

from collections import defaultdict

import pytest

from txnrisk.plans import accounts, pipeline, purchases, scoring
from txnrisk.sources.tables import PURCHASES, read_table


def plain_rings(rows, most):
    """Rings by merging the accounts of each device, and the accounts of crowded devices."""
    users, root = defaultdict(set), {r["user_id"]: r["user_id"] for r in rows}

    def find(u):
        while root[u] != u:
            u = root[u]
        return u

    for r in rows:
        if r["device_id"] is not None:
            users[r["device_id"]].add(r["user_id"])
    for group in users.values():
        if 2 <= len(group) <= most:
            roots = {find(u) for u in group}
            for r in roots:
                root[r] = min(roots)
    rings = defaultdict(list)
    for u in root:
        rings[find(u)].append(u)
    out = {}
    for ring, members in rings.items():
        if len(members) > 1:
            own = [r["class"] for r in rows if r["user_id"] in set(members)]
            out |= {u: (u, ring, len(members), len(own), own.count(1), own.count(1) / len(own)) for u in members}
    crowded = {d for d, group in users.items() if len(group) > most}
    seen = defaultdict(list)
    for r in rows:
        if r["device_id"] in crowded:
            seen[r["user_id"]].append((r["device_id"], r["class"]))
    listed = {(u, len({d for d, _ in on}), len(on), sum(c == 1 for _, c in on), out[u][1] if u in out else None)
              for u, on in seen.items()}
    return set(out.values()), listed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rings_and_crowded_devices_match_a_plain_union(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    rings, listed = plain_rings(read_table(spark, folder, "purchases").distinct().collect(), 20)
    got = accounts.find_account_rings(spark, folder)
    assert got.columns == ["user_id", "ring_id", "ring_accounts", "ring_purchases", "ring_frauds", "ring_fraud_rate"]
    for rows, want in ((got.collect(), rings), (accounts.list_crowded_device_accounts(spark, folder).collect(), listed)):
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_long_chain_is_one_ring(spark, tmp_path):
    rows = [(u, None, None, 1.0, f"d{d}", None, None, None, None, None, u % 2) for u in range(1, 41) for d in (u, u + 1)]
    rows += [(u, None, None, 1.0, "shared", None, None, None, None, None, 0) for u in range(40, 90)]
    spark.createDataFrame(rows, PURCHASES).write.parquet(f"{tmp_path}/purchases.parquet")
    got = accounts.find_account_rings(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(u, 1, 40, 81, 40, 40 / 81) for u in range(1, 41)}
    listed = accounts.list_crowded_device_accounts(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in listed} == {(u, 1, 1, 0, 1 if u == 40 else None) for u in range(40, 90)}


def test_rule_figures_match_the_flags(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r["rule"]: r for r in scoring.evaluate_fraud_rules(spark, folder).collect()}
    rows = pipeline.score_and_flag_purchases(spark, folder).collect()
    risky = {r["country"] for r in purchases.flag_risky_countries(spark, folder).collect() if r["risky"]}
    flags = {"quick_purchase": lambda r: bool(r["quick_purchase"]), "device_velocity": lambda r: r["device_flagged"],
             "risky_country": lambda r: r["country"] in risky, "saved_model": lambda r: r["prediction"] == 1}
    flags["any_rule"] = lambda r: any(flags[f](r) for f in ("quick_purchase", "device_velocity", "risky_country"))
    assert set(got) == set(flags)
    frauds = sum(r["class"] for r in rows)
    for name, flag in flags.items():
        flagged = [r["class"] for r in rows if flag(r)]
        caught = sum(flagged)
        assert tuple(got[name])[1:] == (len(flagged), caught, caught / len(flagged) if flagged else None,
                                        caught / frauds, (len(flagged) - caught) / (len(rows) - frauds))
