"""Test a small example whose expected reports were computed by hand, independently of the jobs' SQL.

Recordings a1 and a2 map to item A. User 1 has train items A (three timestamps) and b, and validation item c.
All listens of users 2 and 3 share one timestamp, so they fall in the train split. In the test split, user 1
listens to A and d, and user 4 listens to b.
"""

import logging
import math
from datetime import datetime, timedelta

import pytest

from playrank.jobs import JOBS
from tests.support import to_sorted_rows, write_tables

DAYS = [datetime(2015, 6, 1) + timedelta(days) for days in range(5)]
# LATE is one half-life before the test year starts; TEST is a Tuesday in that year.
LATE = datetime(2019, 1, 1) - timedelta(90)
TEST = datetime(2019, 1, 8)
TABLES = {
    "interactions_train": [
        *(
            (1, recording, ts)
            for recording, ts in zip(("a1", "a1", "a2", "b", "c"), DAYS)
        ),
        *((2, recording, LATE) for recording in ("a2", "b", "b")),
        *((3, recording, LATE) for recording in ("a1", "b")),
        (4, "a1", LATE),
    ],
    "interactions_test": [
        (1, "a1", TEST),
        (1, "a1", TEST),
        (1, "d", TEST),
        (4, "b", TEST),
    ],
    "tracks_train": [
        ("a1", "Ann", "Song", "A"),
        ("a2", "Ann", "Song", "A"),
        ("b", "ANN", " song", None),
    ],
    "tracks_test": [
        ("a1", "Ann", "Song", "A"),
        ("a2", "Ann", "Song", "Z"),
        ("z", None, None, "Z"),
    ],
    "external_recs": [
        (1, "m", ["b", "A", "d"]),
        (4, "m", ["b"]),
        (1, "n", ["A"]),
        (4, "n", None),
    ],
    "user_factors": [(1, [1.0])],
    "item_factors": [("A", [3.0]), ("b", [1.0]), ("d", [1.0])],
}
# Average precision of model m for user 1, with hits at ranks 2 and 3.
AP = (1 / 2 + 2 / 3) / 2
NDCG = (1 / math.log2(3) + 1 / 2) / (1 + 1 / math.log2(3)), 1 / (1 + 1 / math.log2(3))
DECAY_WEIGHTS = [0.5 ** ((datetime(2019, 1, 1) - day).days / 90) for day in DAYS]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


def test_input_profile_reports_counts_and_logs_preview(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "playrank"):
        profile = to_sorted_rows(JOBS["input_profile"](spark, folder))
    assert {
        ("interactions_train", "user_id", 11, 0, 4, 1),
        ("tracks_train", "recording_mbid", 3, 1, 1, 0),
    } < {*profile}
    assert sum("has the schema" in message for message in caplog.messages) == 4
    assert (
        sum(message.startswith("interactions_train: ") for message in caplog.messages)
        == 10
    )


def test_tuning_logs_each_damping_candidate_and_job_duration(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "playrank"):
        JOBS["baseline_damped_tuned"](spark, folder)
    assert (
        sum(message.startswith("damping on validation") for message in caplog.messages)
        == 16
    )
    assert caplog.messages[-1].startswith("baseline_damped_tuned took")
