"""Synthetic test data. All users, movies and ratings are fictional."""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta

GENRES = ("Drama", "Farce", "Heist", "Nature", "Sport", "Féerie")
N_USERS, N_ITEMS = 150, 80
BUSY_USER, BLOCKBUSTER, WIDE_ID = 7, 7, 2**40 + 1
RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"
FEED_START = datetime(2024, 1, 1)


def build_dirty_skewed_tables():
    """Build tables with dirty records and skewed keys. Ratings depend on genres and latent user factors."""
    rng = random.Random(11)
    item_genres = {
        item: rng.sample(range(len(GENRES)), rng.randint(1, 2))
        for item in range(N_ITEMS + 10)
    }
    user_factors = {
        user: [rng.gauss(0, 0.9) for _ in range(2)]
        for user in [*range(N_USERS + 30), WIDE_ID]
    }

    def sample_rating(user, item):
        angle = 2 * math.pi * item_genres[item][0] / len(GENRES)
        affinity = user_factors[user][0] * math.cos(angle) + user_factors[user][
            1
        ] * math.sin(angle)
        value = (
            2.7
            + 0.15 * item_genres[item][0]
            + user % 3 * 0.2
            + affinity
            + rng.gauss(0, 0.3)
        )
        return min(max(round(2 * value), 1), 10) / 2

    def make_rating_row(user, item):
        return (
            user,
            item,
            sample_rating(user, item),
            datetime(2019, 1, 1) + timedelta(days=rng.randrange(1500)),
        )

    ratings = [
        make_rating_row(user, item)
        for user in [*range(N_USERS), WIDE_ID]
        for item in rng.sample(range(N_ITEMS), rng.choice([1, 2, 12, 25, 30]))
    ]
    ratings += [make_rating_row(BUSY_USER, item) for item in range(N_ITEMS - 4)]
    ratings += [make_rating_row(user, BLOCKBUSTER) for user in range(N_USERS)]
    ratings += [make_rating_row(BUSY_USER, BLOCKBUSTER) for _ in range(300)] + [
        make_rating_row(BUSY_USER, BLOCKBUSTER)
    ] * 700
    ratings += [
        (900, 900, 4.0, None),
        (901, 900, 6.0, datetime(1970, 1, 1)),
        (902, 902, 0.0, datetime(2038, 1, 19)),
    ]
    ratings += [
        (None, 1, 3.0, None),
        (1, None, 3.0, None),
        (1, 2, None, None),
        (1, 2, math.inf, None),
    ]
    ratings += [(2, 3, 3.75, None)]
    ratings += [(1, 2, math.nan, None)] * 2

    movies = [
        (
            item,
            f"Film {item % 70} ({1990 + item % 25})",
            "|".join(GENRES[genre] for genre in genre_ids),
        )
        for item, genre_ids in item_genres.items()
        if item != 5
    ]
    movies += [
        (1, "Another Cut (1984) ", " Drama||drama|Drama"),
        (2, None, None),
        (None, "No Id", "Sport"),
        movies[3],
    ]
    movies += [(900, "  ", ""), (950, None, "Heist")]

    feed, requests = [], []
    for event_id in range(900):
        user = 8 if event_id % 7 == 0 else rng.randrange(N_USERS + 30)
        item = BLOCKBUSTER if event_id % 5 == 0 else rng.randrange(N_ITEMS + 10)
        received_at = FEED_START + timedelta(hours=rng.randrange(24 * 20))
        rated_at = received_at - timedelta(days=rng.choice([0, 0, 0, 2, 7, 8, -7, -8]))
        feed.append(
            (
                event_id,
                user,
                item,
                sample_rating(user, item),
                None if event_id % 50 == 0 else rated_at,
                received_at,
            )
        )
        requests.append(
            (
                event_id,
                user,
                item,
                received_at - timedelta(hours=rng.choice([-1, 0, 3, 24, 25])),
            )
        )
    feed += [(900, None, 1, 3.0, None, FEED_START), (901, 1, 1, None, None, FEED_START)]
    feed += feed[:40] + feed[1:2] * 100
    requests += [(1000 + i, None, BLOCKBUSTER, FEED_START) for i in range(100)]
    requests += [(2000, 1, None, FEED_START)]

    lines = [
        "1::Revised (2001)::Drama",
        "1::Again::Farce",
        "x::Bad Id::Drama",
        "4::::Drama",
        "",
        "999::New::a::b",
    ]
    lines.append("::".join(map(str, movies[0])))
    movie_lines = [
        (file_name, line_number, line)
        for file_name in ("a.dat", "B.dat")
        for line_number, line in enumerate(lines, 1)
    ]
    return dict(
        ratings=ratings,
        movies=movies,
        rating_feed=feed,
        score_requests=requests,
        movie_lines=movie_lines,
    )


def build_zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
