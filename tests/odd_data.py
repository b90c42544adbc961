"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

import random
import zipfile

from tests.support import to_utc_datetime, make_zip

NEW_YEAR_2021 = 1_609_459_200
SECONDS_PER_DAY = 86_400
HOT_MOVIE_ID = 2**40
UNLISTED_MOVIE_IDS = [-7, 999]
EDGE_CASE_TITLES = [
    None,
    "",
    "Up",
    "1995",
    "1995)",
    "Room 12345",
    "Unsure (198?)",
    "Bracketed [1995]",
    "Trailing (1995) ",
    '"Quoted", with \\ and , (2020)',
    "  Leading (2031)",
    "Amélie \U0001f3ac (2001)",
    "Other digits (١٩٩٥)",
    "Zeros (0042)",
    "Twin (1999)",
    "Twin (1999)",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "A|A|",
    "a",
    "A| B",
    "(unsorted)",
    "B|Sci-Fi",
    "A|B",
    "\U0001f3ac|￠",
]
RATING_LINES = [
    "1::41::4.5::1504601962",
    "1::41::4.5::1504601962",
    " 007 :: -3 :: 3 :: -1 ",
    "2::42::NA::2019-01-01",
    "2::42::3,5::",
    "2::43::4.::1e3",
    "3::43::+4::12 ",
    "",
    "user::movie::rating::ts",
    "1234567890123456789::41::4::5",
    "1:::41::4::5",
    "1::41::4",
    "1::41::4::5::",
    "1\t41\t4\t5",
    "\t1::41::4::5",
]
MOVIE_LINES = [
    '41::"Q" one (1991)::X',
    "41::Second entry (1992)::X::Z",
    "42::No genres (1993)",
    " -3 :: padded :: ",
    "44",
    "",
    "id::title::genres",
    "1::::A",
    "2::Up::A|A|",
    "9::Revised::",
    "45:::colon:::",
]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every standard table, keyed by table name."""
    rng = random.Random(7)
    titles = [*EDGE_CASE_TITLES, *(f"Movie {i} ({1984 + i})" for i in range(30))]
    movies = [
        (i, title, EDGE_CASE_GENRES[i % len(EDGE_CASE_GENRES)])
        for i, title in enumerate(titles)
    ]
    movies += [(HOT_MOVIE_ID, "Hit (1997)", "A|B"), (500, "Never rated (1990)", "C")]
    movie_ids = [movie_id for movie_id, *_ in movies[:-1]] + UNLISTED_MOVIE_IDS
    user_ids = [-1, 0, 2**62, *range(1, 45)]

    def sample_rating() -> float | None:
        return rng.choice(
            [None, 0.0, 6.0, 3.3, *[half_stars / 2 for half_stars in range(1, 11)] * 3]
        )

    def sample_ts() -> int | None:
        typical_timestamps = rng.sample(range(10**9, 13 * 10**8), 16)
        return rng.choice([None, 0, -1, 946_684_799, *typical_timestamps])

    ratings = [
        (u, m, sample_rating(), sample_ts())
        for u in user_ids
        for m in rng.sample(movie_ids[:8], 7)
    ]
    ratings += [
        (u, m, sample_rating(), sample_ts())
        for u in user_ids
        for m in rng.choices(movie_ids, k=9)
    ]
    ratings += [(0, movie_id, 4.0, sample_ts()) for movie_id in movie_ids[3:]]
    ratings += [
        (100 + i, HOT_MOVIE_ID, sample_rating(), sample_ts()) for i in range(60)
    ]
    ratings += [(200 + i, 600 + i, 5.0, sample_ts()) for i in range(15)]
    ratings += [(300, 700, None, 5), *[(5, HOT_MOVIE_ID, 3.0, 10**9)] * 150]
    ratings += ratings[::2]

    feed = []
    for event_id in range(250):
        received_ts = NEW_YEAR_2021 + event_id * 7_200
        ts = rng.choice(
            [
                None,
                received_ts - 7 * SECONDS_PER_DAY,
                received_ts - 7 * SECONDS_PER_DAY - 1,
                *[received_ts - 60] * 6,
            ]
        )
        user_id = rng.choice([*user_ids[:12], 900, 901])
        movie_id = rng.choice([*movie_ids[::3], 500, 603, 800])
        event = (event_id, user_id, movie_id, sample_rating(), ts)
        feed.append((*event, to_utc_datetime(received_ts + rng.choice([0, 0.5]))))
    feed += [
        (250 + i, 5, HOT_MOVIE_ID, 2.0 - i, 10**9, to_utc_datetime(NEW_YEAR_2021))
        for i in range(2)
    ]
    feed += feed[::5]

    delays = [-1, 0, 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 1]
    requests = [
        (i, None if i % 9 == 0 else user_id, movie_id, (ts or 0) - rng.choice(delays))
        for i, (_, user_id, movie_id, _, ts, _) in enumerate(feed)
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed,
        "score_requests": requests,
        "rating_lines": [
            (i, f"r {i % 2}+.dat", line) for i, line in enumerate(RATING_LINES)
        ],
        "movie_lines": [(i, "m.dat", line) for i, line in enumerate(MOVIE_LINES)],
        "rating_archives": _make_archives(ratings),
    }


def _make_archives(ratings: list[tuple]) -> list[tuple]:
    def make_export_files(
        rows: list[tuple], year_offset: int, line_ending: str
    ) -> dict[str, str]:
        rating_lines = ["::".join(map(str, row)) for row in rows] + RATING_LINES
        movie_lines = [
            f"{i}::Film {i} ({1990 + (i + year_offset) % 25})::A|B" for i in range(40)
        ]
        return {
            "x/ratings.dat": line_ending.join(rating_lines),
            "x/movies.dat": line_ending.join(movie_lines + MOVIE_LINES) + line_ending,
            "x/old_ratings.dat": "9::9::1::1",
        }

    base_archive = make_zip(make_export_files(ratings[:500], 0, "\n"))
    contents = [
        base_archive,
        base_archive,
        make_zip(make_export_files(ratings[:800], 3, "\r\n"), zipfile.ZIP_STORED),
        make_zip({"ratings.dat": "1::1::1::1\n"}),
        make_zip(
            {"ratings.dat": "8::8::123456789012::999999999999999999", "movies.dat": ""}
        ),
        base_archive[:-30],
        b"not a zip",
        b"",
        None,
    ]
    return [(i, "export.zip", content) for i, content in enumerate(contents)]
