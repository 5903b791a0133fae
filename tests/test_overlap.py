"""Estimated numbers of shared users against exact ones."""

from __future__ import annotations

from causerie.plans.overlap import SHARED_USERS_SQL, merged_users, run_server_shared_users, server_users, shared_users
from tests.conftest import duck


def test_servers_of_the_log(spark, sf001):
    exact = {row[:2]: row[2:] for row in duck(sf001).execute(SHARED_USERS_SQL).fetchall()}
    found = {tuple(row[:2]): row[2:] for row in run_server_shared_users(spark, sf001).collect()}
    assert exact.keys() == found.keys()
    assert all(abs(a - b) <= 0.05 * exact[pair][1] for pair in exact for a, b in zip(exact[pair], found[pair], strict=True))


def test_large_servers_and_a_later_log(spark):
    def users(server, first, last):
        return spark.range(first, last).selectExpr(f"'{server}' AS server_id", "CAST(id AS STRING) AS user_id")

    early = server_users(users("a", 0, 60_000).unionByName(users("b", 50_000, 80_000)))
    odd = spark.createDataFrame([("c", ""), ("c", ""), ("c", None), (None, "1")], "server_id STRING, user_id STRING")
    late = server_users(users("a", 40_000, 100_000).unionByName(odd))
    found = {tuple(row[:2]): tuple(row[2:]) for row in shared_users(merged_users(early.unionByName(late))).collect()}
    exact = {("a", "b"): (30_000, 100_000), ("a", "c"): (0, 100_001), ("b", "c"): (0, 30_001)}
    assert found.keys() == exact.keys()
    assert all(abs(x - y) <= 0.05 * exact[pair][1] for pair in exact for x, y in zip(exact[pair], found[pair], strict=True))
