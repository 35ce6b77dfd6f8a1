import pytest

from adsift.operators import identity
from adsift.plans import identity as ip
from tests.compare import assert_same, duck


@pytest.mark.parametrize("query,sql", [
    (ip.link_device_ids, ip.LINK_DEVICE_IDS_SQL),
    (ip.linked_user_profiles, ip.LINKED_USER_PROFILES_SQL),
], ids=["link_device_ids", "linked_user_profiles"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, query, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_chain_and_hub_components(spark):
    # A long chain (many rounds), a hub shared by many rows, and loners.
    rows = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    rows += [("hub", f"h{i:02d}") for i in range(30)] + [("solo", None), ("z", "z")]
    df = spark.createDataFrame(rows, "imei string, mac string")
    for c in identity.USER_ID_PRIORITY:
        if c not in ("imei", "mac"):
            df = df.withColumn(c, df["imei"].substr(0, 0))
    got = {r.device_id: r.group_id for r in identity.link_device_ids(df).collect()}
    assert all(got[f"c{i:03d}"] == "c000" for i in range(41))
    assert got["hub"] == "h00" and all(got[f"h{i:02d}"] == "h00" for i in range(30))
    assert got["solo"] == "solo" and got["z"] == "z"
    assert len(got) == 41 + 31 + 2


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("which,day", [("sf", None), ("sf", "2024-03-05"), ("odd", None)])
def test_update_equals_a_full_run(spark, request, scratch, which, day):
    data_dir = request.getfixturevalue(which)
    changes = ip.update_identity_groups(spark, data_dir, f"{scratch}/updated", day=day).collect()
    updated = spark.read.parquet(f"{scratch}/updated")
    assert _rows(updated) == _rows(ip.link_device_ids(spark, data_dir))
    assert changes and all(r.old_group_id is None or r.group_id < r.old_group_id for r in changes)
    assert len({r.device_id for r in changes}) == len(changes)
    again = ip.update_identity_groups(spark, data_dir, f"{scratch}/again", f"{scratch}/updated", day)
    assert again.collect() == []
    assert _rows(spark.read.parquet(f"{scratch}/again")) == _rows(updated)


def test_new_events_join_and_extend_groups(spark):
    """Groups b and e are joined by a new, smaller id; c gets no event and stays."""
    groups = spark.createDataFrame([("b", "b"), ("d", "b"), ("e", "e"), ("f", "e"), ("c", "c")],
                                   "device_id string, group_id string")
    from adsift.schema import USER_ID_PRIORITY
    rows = [("d", "a", ""), ("f", "a", "a"), ("z", "", ""), ("d", "b", None)]
    events = spark.createDataFrame(rows, "imei string, mac string, idfa string").selectExpr(
        "*", *(f"'' as {c}" for c in USER_ID_PRIORITY if c not in ("imei", "mac", "idfa")))
    assert _rows(identity.changed_groups(groups, events)) == sorted([
        ("a", None, "a"), ("z", None, "z"), ("b", "b", "a"), ("d", "b", "a"), ("e", "e", "a"), ("f", "e", "a")], key=str)
