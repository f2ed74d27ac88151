"""Test synthetic host logs against hand-computed results and the absence model against sample logs."""

from __future__ import annotations

import pytest

from offerlens.operators.host_logs import logged_utilisation, with_logged_state
from offerlens.plans import estimates
from offerlens.schema import HOST_LOGS_SCHEMA
from tests.compare import assert_same_rows
from tests.markets import EDGE_CASE_LOGS, timestamp_at, make_df


@pytest.fixture
def logs(spark):
    return make_df(spark, EDGE_CASE_LOGS, HOST_LOGS_SCHEMA)


def test_utilisation_applies_corrections_and_excludes_unknown_intervals(logs):
    assert_same_rows(
        logged_utilisation(logs), [(1, 1, 10, 30, 5, 0.75), (2, 6, 0, 0, 0, None)]
    )


def test_logged_state_is_joined_as_of_row_timestamp(spark, logs):
    states = {-1: None, 0: "listed", 9: "listed", 10: "rented"}
    states |= {44: "offline", 45: None, 999: "rented"}
    expected = [
        (1, 1, timestamp_at(minute), state) for minute, state in states.items()
    ] * 2
    expected += [(1, 2, timestamp_at(20), None), (None, 1, timestamp_at(20), None)]
    rows = [dict(zip(("machine_id", "num_gpus", "ts"), row)) for row in expected]
    rows = make_df(spark, rows, "machine_id bigint, num_gpus int, ts timestamp")
    assert_same_rows(with_logged_state(rows, logs, "ts"), expected)


def test_inferred_causes_outperform_majority_class_baseline(spark, sample_dir):
    audit_pdf = estimates.absence_cause_audit(spark, sample_dir).toArrow().to_pandas()
    n_correct = audit_pdf.n_absences[audit_pdf.cause == audit_pdf.logged_cause].sum()
    assert n_correct > audit_pdf.groupby("logged_cause").n_absences.sum().max()
    # Outages are rare, so overall accuracy would hide a model that never detects one.
    predicted_outages = audit_pdf[audit_pdf.cause == "outage"]
    assert (
        predicted_outages.n_absences[predicted_outages.logged_cause == "outage"].sum()
        > predicted_outages.n_absences.sum() / 2
    )
