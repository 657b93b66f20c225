"""The ticket forecast uses nothing from its future, covers every device and ranks them better than chance."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from qoscube.plans import ticket_risk
from qoscube.sources.logs import read_messages
from qoscube.sources.tables import read_table


def test_future_changes_no_risk(spark, small_dir):
    devices, tickets = (read_table(spark, small_dir, t) for t in ("probe_devices", "care_tickets"))
    messages = read_messages(spark, small_dir)
    at = F.lit(ticket_risk.FORECAST_AT)
    found = {r["probe_id"]: r for r in ticket_risk.forecast(devices, messages, tickets).collect()}
    blind = {r["probe_id"]: r for r in ticket_risk.forecast(
        devices, messages.filter(F.col("received_at") < at), tickets.filter(F.col("opened_at") < at)).collect()}
    assert len(found) == devices.count() and not any(r["opened"] for r in blind.values())
    assert {p: r["risk"] for p, r in found.items()} == pytest.approx({p: r["risk"] for p, r in blind.items()}, abs=1e-6)
    ahead = tickets.filter((F.col("opened_at") >= at) & (F.col("opened_at") < at + F.lit(ticket_risk.AHEAD)))
    assert {p for p, r in found.items() if r["opened"]} == {r["probe_id"] for r in ahead.collect()} & found.keys()


def test_no_tickets(spark, small_dir):
    devices, tickets = (read_table(spark, small_dir, t) for t in ("probe_devices", "care_tickets"))
    risks = ticket_risk.forecast(devices, read_messages(spark, small_dir), tickets.limit(0))
    assert {(r["risk"], r["opened"]) for r in risks.collect()} == {(0.0, False)}


def test_ranks_better_than_chance(spark, data_root):
    assert ticket_risk.ranking_quality(ticket_risk.ticket_risk_forecast(spark, os.path.join(data_root, "sf0.1"))) >= 0.6
