"""Typical silences against every single one."""

from __future__ import annotations

from collections import defaultdict

from causerie.plans.silence import SILENCES_SQL, run_channel_silence, typical_silence
from tests.conftest import duck


def in_the_middle(found, exact):
    low, high = (sum(x <= found for x in exact), sum(x >= found for x in exact))
    return min(low, high) >= 0.49 * len(exact)


def test_medians_by_month_and_over_all_months(spark, sf001, tmp_folder):
    by_month, by_channel = defaultdict(list), defaultdict(list)
    for server, channel, month, seconds in duck(sf001).execute(SILENCES_SQL).fetchall():
        by_month[server, channel, month].append(seconds)
        by_channel[server, channel].append(seconds)
    found = {tuple(r[:3]): r for r in run_channel_silence(spark, sf001, f"{tmp_folder}/months").collect()}
    assert {k: r.silences for k, r in found.items()} == {k: len(v) for k, v in by_month.items()}
    assert all(in_the_middle(r.median_seconds, by_month[k]) for k, r in found.items())
    whole = typical_silence(spark.read.parquet(f"{tmp_folder}/months"), "server_id", "channel").collect()
    assert len(whole) == len(by_channel) and all(in_the_middle(r.median_seconds, by_channel[r.server_id, r.channel]) for r in whole)
