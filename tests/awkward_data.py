"""A small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed lines and user names. Values are sampled from short
lists to produce frequent ties, duplicates and hot keys.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

NAN = math.nan
MAX_BIGINT_ID = 2**63 - 1

TITLES = [
    "Alpha (1995)",
    "Alpha (2005)",
    "alpha (1995)",
    "Alpha  (1995)",
    "Alpha (1984) (2006)",
    "Beta (1999) ",
    "Beta(2001)",
    "Beta (2003-2006)",
    "Beta (2001) (Long Cut)",
    "Beta",
    "Tab\t(1990)",
    "Hard\u00a0(1990)",
    "Wide (２００１)",
    "Closed (1999)\n",
    "Two\nLines (1999)",
    "Return\r\u2028s (1999)",
    " (1999)",
    "(1999)",
    "  (1999)",
    "",
    None,
    "Old (0001)",
    "Far (9999)",
    "Zero (0000)",
    "Édge, The (1900)",
    "ÉDGE 100% (2030)",
    'Say "Hi" (2031)',
    "🎬 Star (1975)",
    "\uffff Last (1975)",
    "A.*[b (1960)",
    "aaaaaaaaaaaaaaaaaaaaab (1961)",
    "Long " * 300 + "Tail (1962)",
]
GENRES = [
    "Drama",
    "Drama",
    "Comedy",
    "Drama|Comedy",
    "Comedy|Drama|Opera",
    "Docu-Drama",
    "drama",
    "Drama|Drama",
    "Drama|",
    "|",
    " Drama | Opera ",
    "Drama, Opera",
    "Space-Opera",
    "ÉPIC|épic",
    "(no genres listed)",
    "(No Genres Listed)",
    "Opera|(no genres listed)",
    "None",
    "Canone",
    "",
    "  ",
    None,
]
GENRE_TERMS = [
    None,
    None,
    None,
    "",
    " , ",
    "Drama",
    "drama",
    "Drama,Comedy",
    " Comedy ,,Drama,Drama",
    "Opera",
    "a",
    "|",
    "none",
    "None",
    "_NONE_,Opera",
    "(no genres listed)",
    "No Genre Listed",
    "Comedy|Drama|Opera",
    "Western",
    "épic",
]
SEARCH_TERMS = [None] * 8 + [
    "",
    " ",
    "a",
    "ALPHA",
    "édge",
    "100%",
    ".*[",
    "(19",
    "ng tail",
    "🎬",
    "zzz",
]
SEARCH_TERMS += ["aaaaaaaaaaaaaaaaab", "aaaaaaaaaaaaaaaaac", "alpha (1995) "]

MOVIE_IDS = [*range(1, 131), 0, -5, 5_000_000_001, MAX_BIGINT_ID]
USER_IDS = [*range(1, 41), 0, -7, 5_000_000_002, MAX_BIGINT_ID]
MOVIE_ID_STRINGS = [
    *map(str, range(1, 31)),
    "-5",
    "017",
    " 17",
    "m17",
    "17.0",
    "",
    "9" * 30,
    None,
]
USER_ID_STRINGS = [
    *map(str, range(1, 13)),
    "-7",
    "002",
    " 2",
    "2 ",
    "Guest",
    "",
    " ",
    "9" * 45,
    "٣",
    None,
]
ACTIONS = ["list"] * 4 + [
    "unlist",
    "unlist",
    "click",
    "click",
    "like",
    "LIST",
    "list ",
    "",
    None,
]

CSV_LINES = {
    "ratings.csv": [
        "userId,movieId,rating,timestamp",
        "1,2,3.5,100",
        "1,2,3.5,100",
        "",
        "   ",
        "1,2,4",
        '"1","3","4.0","5"',
        " +1 , -2 , .5 , 7 ",
        "1,2,NaN,1",
        "1,2,1e1,1",
        '1,2,"3,5",1',
        "1,2,4.0d,1",
        "1.0,2,3,1",
        "9223372036854775808,2,3,1",
        "1,2,3,2019-06-01",
        "٣,2,3,1",
        '1,2,7.25,"",extra',
        ",,,",
        "#1,2,3,4",
        "userId,movieId,rating,timestamp",
        "1,2,Infinity,1",
    ],
    "tags.csv": [
        "userId,movieId,tag,timestamp",
        "1,2,NA,3",
        "1,2,null,3",
        "1,2,007,3",
        "1,2, padded ,3",
        '1,2,"a, b",3',
        '1,2,"""quoted"" start",3',
        '1,2,"""",3',
        '1,2,"",3',
        "1,2,back\\,3",
        '1,2,"back\\",3',
        '1,2," ",3',
        "1,2,🎬,x",
        "x",
        '1,2,"end """"",3',
        '1,2,"a"",""b",3',
    ],
    "movies.csv": [
        "movieId,title,genres",
        '1,"Say ""Hi"", Bob (1999)",Drama|Comedy',
        "2,Édge (2000),",
        "3",
        "x,No Id,Drama,more",
        '4,"Last","""Odd"""',
        "4,Again, ",
    ],
    "links.csv": ["movieId,imdbId,tmdbId", "1,0114709,862", '2,"0000001",', "N/A,1,2"],
}

JSON_PAYLOADS = [
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    "{",
    "not json",
    '[{"userId": "1", "movieId": "2", "action": "list"}]',
    "{'userId': '1', 'movieId': '2', 'action': 'list'}",
    '{"userId": "1", "movieId": "2", "action": "list"} and more',
    '{"userId": "1", "movieId": "2", "action": "list"}{"userId": "3"}',
    '{"userId": "1", "movieId": "2", "action": "list"},{"_end_of_text": 1}]',
    '{"userId": "1", "movieId": "2", "action": "list",}',
    '{"userId": "1", "movieId": "2", "action": "list", "x": NaN}',
    '{"userId": "1", "movieId": "2", "action": "li',
    '{"userId": "1", "movieId": 2, "action": "list"}',
    '{"userId": null, "movieId": "2", "action": ["list"]}',
    '{"userId": {"a": "1"}, "movieId": true, "action": "list"}',
    '{"userid": "1", "movieId": "2", "action": "list"}',
    '  {"action": "", "movieId": "", "userId": "", "page": {"ts": [1, {"userId": 2}]}}\t',
    '{"userId": "\\u00e9\\n\\"\\\\ \\ud83c\\udfac", "movieId": " 2", "action": "list"}',
]
JSON_TIMESTAMPS = [
    "2024-02-20T10:00:00",
    "2024-02-20T10:00:00.5",
    "2024-02-20T23:59:59.999999Z",
    1708423200,
    "2024-02-20T10:00:00+02:00",
    "2024-02-20T10:00:00.25-00:30",
    "2024-02-20T10:00:00+23:59",
    "2024-03-02T00:00:00",
    "2024-02-30T10:00:00",
    "2024-02-20T24:00:00",
    "2024-02-20T10:00:60",
    "2024-02-20 10:00:00",
    "2024-02-20",
    "2024-02-20T10:00:00.1234567",
    "just now",
    "",
    None,
]
LOG_FILES = [
    "2024-01-30.jsonl",
    "2024-01-31.jsonl",
    "2024-02-20.jsonl",
    "2024-03-05.jsonl",
    "2024-02-30.jsonl",
    "2024-2-3.jsonl",
    "backup.jsonl",
    "2024-02-20.jsonl.tmp",
    "_hidden.jsonl",
    "old/2024-02-20.jsonl",
    "x=2024-02-20.jsonl",
    "odd [*] {name}, 100%.jsonl",
]
POSTERS = [
    "/a.jpg",
    "/",
    "",
    "junk",
    'https://x.example/t/p/w500/"é\\.jpg',
    "https://x.example/t/p/w500/",
    "https://x.example/t/p/w500",
    "http://x.example/t/p/w92/t/p/w500/b.jpg?v=2",
    "httpx/t/p//c",
    "https://x.example/d.jpg",
    " /e.jpg",
    "ftp://x.example/t/p/w92/f.jpg",
    "http/t/p/w/new\nline",
]


def tables() -> dict[str, list[tuple]]:
    """Generate rows for every declared table."""
    rng = random.Random(7)
    return {
        "ratings": _generate_ratings(rng),
        "movie_tags": _generate_tags(rng),
        "movies": [
            (movie, _make_title(movie), rng.choice(GENRES))
            for movie in MOVIE_IDS
            if movie != 6
        ],
        "movie_links": [
            (m, "0001", rng.choice(["7", None])) for m in [*MOVIE_IDS[5:], 999]
        ],
        "csv_lines": _generate_csv_lines(),
        "feedback": feedback(rng, 1500),
        "feedback_lines": [
            (index, rng.choice(LOG_FILES), text)
            for index, text in enumerate(_generate_json_payloads(rng))
        ],
        "feedback_posts": generate_posts(rng),
        "api_requests": [
            _generate_request(rng, request_id) for request_id in range(900)
        ],
        "posters": [
            (movie, poster) for movie, poster in zip(MOVIE_ID_STRINGS[:-1], POSTERS * 3)
        ],
        "user_vectors": _vectors(rng, [user for user in USER_IDS if user != 3]),
        "movie_vectors": _vectors(
            rng, [*(movie for movie in MOVIE_IDS if movie != 4), 998]
        ),
    }


def feedback(rng: random.Random, count: int) -> list[tuple]:
    """Generate events with late, future, tied and null timestamps; about a third are by `guest`."""
    events = []
    for _ in range(count):
        day = date(2024, 1, 1) + timedelta(
            rng.choice([0, 1, 29, 30, 31, 45, 58, 59, 61])
        )
        offset = timedelta(
            days=rng.choice([0, 0, 0, -20, 2]), seconds=rng.choice([0, 0.75, 86399.9])
        )
        ts = datetime(day.year, day.month, day.day, tzinfo=UTC) + offset
        user = "guest" if rng.random() < 1 / 3 else rng.choice(USER_ID_STRINGS)
        event_ts = None if rng.random() < 0.15 else ts
        events.append(
            (day, event_ts, user, rng.choice(MOVIE_ID_STRINGS), rng.choice(ACTIONS))
        )
    return [
        *events,
        *events[:40],
        (date(2024, 1, 2), None, "only long ago", "1", "list"),
    ]


def generate_posts(rng: random.Random) -> list[tuple]:
    """Generate valid and malformed request bodies received around midnight UTC."""
    midnight = datetime(2024, 2, 1, tzinfo=UTC)
    bodies = [
        *_generate_json_payloads(rng),
        None,
        '{\n"userId": "1",\r\n"movieId": "2",\n"action": "x"\n}',
    ]
    return [
        (midnight + timedelta(microseconds=rng.choice([-1, 0, 1])), body)
        for body in bodies
    ]


def _make_title(movie: int) -> str | None:
    return (
        TITLES[movie - 10]
        if 10 <= movie < 10 + len(TITLES)
        else f"Film ({1950 + movie % 61})"
    )


def _generate_ratings(rng: random.Random) -> list[tuple]:
    ratings = [0.5, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0, 3.25, 0.0, 6.0, NAN, None]
    timestamps = [
        None,
        0,
        -1,
        1_700_000_000_000,
        -(2**63),
        9_223_372_036,
        9_223_372_037,
    ]
    timestamps += [1_700_000_000 - month * 2_600_000 for month in range(30)]
    movies = [*range(1, 46), 0, -5, MAX_BIGINT_ID, 777, None]
    random_pairs = [
        (rng.choice([*USER_IDS, None]), rng.choice(movies)) for _ in range(1500)
    ]
    skewed_pairs = [(user, movie) for user in range(1, 700) for movie in (1, 2)]
    return [
        (*pair, rng.choice(ratings), rng.choice(timestamps))
        for pair in random_pairs + skewed_pairs + [(1, 3)] * 150
    ]


def _generate_tags(rng: random.Random) -> list[tuple]:
    tags = ["fun", "Fun", "fun ", "", None, "é", "e\u0301", "🎬", "\uffff", "x" * 2000]
    pairs = [
        (rng.choice([*USER_IDS, None]), rng.choice([*range(60), None]))
        for _ in range(1500)
    ]
    pairs += [(user, movie) for user in range(1, 700) for movie in (1, 2)] + [
        (1, 3)
    ] * 900
    return [(*pair, rng.choice(tags), rng.choice([1, None])) for pair in pairs]


def _generate_csv_lines() -> list[tuple]:
    headers_only = {name: lines[:1] for name, lines in CSV_LINES.items()}
    deliveries = {
        1: {**CSV_LINES, "notes.csv": ["note", "1"]},
        -2: {name: lines for name, lines in CSV_LINES.items() if name != "links.csv"},
        5_000_000_003: {**headers_only, "tags.csv": ["", "4,5,after a blank header,6"]},
    }
    return [
        (delivery_id, name, line_number, line)
        for delivery_id, files in deliveries.items()
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_json_payloads(rng: random.Random) -> list[str]:
    choices = {
        "ts": JSON_TIMESTAMPS,
        "userId": USER_ID_STRINGS,
        "movieId": MOVIE_ID_STRINGS,
        "action": ACTIONS,
    }
    records = (
        {key: rng.choice(values) for key, values in choices.items()} for _ in range(500)
    )
    return JSON_PAYLOADS * 3 + [
        json.dumps(record, ensure_ascii=False) for record in records
    ]


def _generate_request(rng: random.Random, request_id: int) -> tuple:
    years = [None, None, None, 0, 1960, 1995, 1999, 9999, -(2**31)]
    ids = ",".join(
        filter(
            None, rng.choices([*MOVIE_ID_STRINGS, " ", "1 "], k=rng.choice([0, 5, 80]))
        )
    )
    return (
        request_id,
        rng.choice(
            [
                "user_recs",
                "user_recs",
                "browse",
                "browse",
                "popular",
                "similar",
                "by_ids",
                "posters",
            ]
        ),
        rng.choice([*USER_ID_STRINGS, "guest", "1", "1", "1", "1"]),
        rng.choice([*MOVIE_ID_STRINGS, *["2"] * 10]),
        rng.choice([None, None, -1, 0, 1, 2, 3, 15, 2**31 - 1]),
        rng.choice(GENRE_TERMS),
        rng.choice(years),
        rng.choice(years),
        rng.choice(SEARCH_TERMS),
        rng.choice([ids, ids, ids, None]),
        rng.choice(["w185", "original", "W500", " w342", "", None]),
    )


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate random vectors, including zero, identical, parallel and opposite ones."""
    base = [rng.uniform(-0.5, 1.2) for _ in range(12)]
    edge_cases = [[0.0] * 12, base, base, [2 * x for x in base], [-x for x in base]]
    return [
        (
            vec_id,
            (
                edge_cases[vec_id % 10]
                if vec_id % 10 < 5
                else [rng.uniform(-0.5, 1.2) for _ in range(12)]
            ),
        )
        for vec_id in ids
    ]
