"""A small dataset covering the edge cases the jobs must handle. All IDs and names are synthetic."""

import random
from datetime import datetime, timedelta

HOT_USER_ID = 7
STYLES, SONGS_PER_STYLE, RANK = 4, 60, 25
REGULAR_USER_IDS = [-(2**63), -5, 0, 2**31, 2**63 - 1, *range(100, 140)]
# Strings whose binary sort order differs from their case-insensitive, UTF-16 code unit or trimmed sort order.
EDGE_CASE_IDS = ["", " ", "R001", "r001 ", "～", "\U0001f3b5", "é", "é", "x" * 400]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1970, 1, 1),
    datetime(2014, 12, 31, 23, 59, 59, 999_999),
    datetime(2015, 1, 1),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 11, 4, 1, 30),
    datetime(2018, 12, 31, 23, 59, 59, 999_999),
    datetime(2019, 1, 1),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 3, 10, 23, 59, 59, 999_999),
    datetime(2019, 3, 11),
    datetime(2020, 1, 1),
]


def make_recording_id(number: int) -> str:
    return f"r{number:03d}"


def make_song_id(number: int) -> str:
    return f"song{number:03d}"


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    items = sorted(
        {
            mbid or msid
            for msid, _, _, mbid in _generate_train_tracks()
            if msid is not None
        }
        | set(EDGE_CASE_IDS)
    )
    train_listens = _generate_train_listens(rng)
    return {
        "interactions_train": train_listens,
        "interactions_test": _generate_test_listens(rng, train_listens),
        "tracks_train": _generate_train_tracks(),
        "tracks_test": _generate_test_tracks(),
        "external_recs": _generate_recommendations(rng, items),
        "user_factors": _vectors(rng, [HOT_USER_ID, 999, *REGULAR_USER_IDS[:30]]),
        "item_factors": _vectors(
            rng, ["never heard", *rng.sample(items, len(items) - 30)]
        ),
    }


def _generate_listens(
    rng: random.Random, user: int | None, count: int, start: datetime, days: int
) -> list[tuple]:
    """Generate a user's listens. Regular users favour one style's first songs; hot and null users sample uniformly."""

    def sample_song() -> int:
        if user in (None, HOT_USER_ID) or rng.random() < 0.05:
            return rng.randrange(STYLES * SONGS_PER_STYLE)
        return user % STYLES * SONGS_PER_STYLE + int(
            SONGS_PER_STYLE * rng.random() ** 2
        )

    return [
        (
            user,
            make_recording_id(sample_song()),
            start + timedelta(seconds=rng.randrange(days * 86_400)),
        )
        for _ in range(count)
    ]


def _generate_edge_case_listens(rng: random.Random, start: datetime) -> list[tuple]:
    users = [None, HOT_USER_ID, *REGULAR_USER_IDS[:8]]
    recordings = [None, make_recording_id(1), make_song_id(2), *EDGE_CASE_IDS]
    timestamps = [*EDGE_CASE_TIMESTAMPS, start + timedelta(days=30)]
    return [
        (rng.choice(users), rng.choice(recordings), rng.choice(timestamps))
        for _ in range(150)
    ]


def _generate_train_listens(rng: random.Random) -> list[tuple]:
    start = datetime(2015, 1, 1)
    noon = datetime(2017, 6, 1, 12)
    rows = [
        row
        for user in [None, *REGULAR_USER_IDS]
        for row in _generate_listens(rng, user, rng.randint(15, 60), start, 1_460)
    ]
    rows += (
        _generate_listens(rng, HOT_USER_ID, 700, start, 1_460)
        + [(HOT_USER_ID, make_recording_id(3), noon)] * 300
    )
    rows += [
        (HOT_USER_ID, make_recording_id(step % 9), noon + timedelta(microseconds=step))
        for step in range(100)
    ]
    rows += [
        (200, make_recording_id(5), noon),
        (201, "heard at no time", None),
        (201, make_recording_id(5), None),
    ]
    rows += [(202, make_recording_id(number), noon) for number in range(40)] + [
        (203, None, noon)
    ]
    rows += [(None, "heard by nobody", start)] + [
        (None, None, None),
        (HOT_USER_ID, make_recording_id(4), None),
    ] * 2
    # Two accounts that exactly duplicate user 100's history, and one near-duplicate.
    user_history = [row for row in rows if row[0] == 100]
    rows += [(user, *row[1:]) for user in (210, 211) for row in user_history] + [
        (212, *row[1:]) for row in user_history[4:]
    ]
    rows += _generate_edge_case_listens(rng, start)
    return rng.sample(rows, len(rows)) + rng.sample(rows, 40)


def _generate_test_listens(
    rng: random.Random, train_listens: list[tuple]
) -> list[tuple]:
    start = datetime(2019, 1, 1)
    users = [None, 201, 300, 301, *REGULAR_USER_IDS[:-5]]
    rows = [
        row
        for user in users
        for row in _generate_listens(rng, user, rng.randint(1, 25), start, 365)
    ]
    rows += _generate_listens(rng, HOT_USER_ID, 400, start, 4) + [
        (302, None, start),
        (303, "new song", start),
    ]
    rows += (
        _generate_edge_case_listens(rng, start)
        + rng.sample(train_listens, 30)
        + [(None, None, None)] * 2
    )
    return rng.sample(rows, len(rows)) + rng.sample(rows, 40)


def _generate_train_tracks() -> list[tuple]:
    rows = [
        (
            make_recording_id(number),
            f"Artist {number // 10}",
            f"Title {number}",
            None if number % 3 == 0 else make_song_id(number),
        )
        for number in range(10, STYLES * SONGS_PER_STYLE - 10)
    ]
    return rows + [
        (make_recording_id(1), "Band", "Hit", make_song_id(1)),
        (make_recording_id(1), "Band", "Hit", make_song_id(1)),
        (make_recording_id(2), "BAND", "Hit", make_song_id(1)),
        (make_recording_id(2), "Band", "Hit (live)", make_song_id(1)),
        (make_recording_id(3), " band ", "HIT", None),
        (make_recording_id(3), "Band", "hit   (LIVE)", None),
        (make_recording_id(4), "Band", "Hit (live)", make_song_id(1)),
        (make_recording_id(4), "Band", "Hit (live)", None),
        (make_recording_id(5), "Duo", "Air", make_song_id(5)),
        (make_recording_id(5), "Duo", "Air", make_song_id(2)),
        (make_recording_id(6), "duo", "air", None),
        (make_recording_id(7), "Écho", "One", ""),
        (make_recording_id(8), "écho", "one", None),
        (make_recording_id(9), None, "", make_recording_id(12)),
        ("unheard 1", "Band\t", "Hit", None),
        ("unheard 2", "écho", "one", None),
        ("unheard 3", "  ", None, None),
        ("unheard 4", "Band", "Hit", make_song_id(1)),
        ("", "Artist 1", "Title 10", None),
        (None, "Band", "Hit", "other"),
        (None, None, None, None),
    ]


def _generate_test_tracks() -> list[tuple]:
    """Generate tracks with added, cleared and dropped MBID mappings. One album is off by one, forming a long chain."""
    mbid_overrides = {
        make_recording_id(number): make_song_id(number + 1 + (number % 3 == 2))
        for number in range(60, 110)
    }
    mbid_overrides |= {
        make_recording_id(12): make_song_id(1),
        make_recording_id(13): None,
        make_recording_id(15): "",
        make_recording_id(16): make_recording_id(238),
    }
    base_tracks = [
        row
        for row in _generate_train_tracks()
        if row[0]
        not in (make_recording_id(2), make_recording_id(20), make_recording_id(21))
    ]
    rows = [
        (msid, artist, title, mbid_overrides.get(msid, mbid))
        for msid, artist, title, mbid in base_tracks
    ]
    return rows + [
        (make_recording_id(235), "New", "Link", make_song_id(11)),
        ("new song", None, None, None),
    ]


def _generate_recommendations(rng: random.Random, items: list[str]) -> list[tuple]:
    candidates = [*items, "never heard"]
    rows = [
        (user, "long", rng.sample(candidates, 100))
        for user in [HOT_USER_ID, 999, *REGULAR_USER_IDS[:35]]
    ]
    rows += [
        (user, "Short", rng.sample(candidates, rng.randint(0, 30)))
        for user in REGULAR_USER_IDS[10:]
    ]
    return rows + [
        (300, "long", None),
        (300, "Short", []),
        (100, "silent", None),
        (998, "unmet", candidates[:5]),
    ]


def _vectors(rng: random.Random, ids: list) -> list[tuple]:
    """Generate coarsely quantised vectors to force score ties, including two zero vectors and several duplicates."""
    vectors = [[rng.randint(-2, 3) / 8 for _ in range(RANK)] for _ in ids]
    vectors[2] = vectors[3] = [0.0] * RANK
    vectors[5:10] = [vectors[4]] * 5
    return list(zip(ids, vectors))
