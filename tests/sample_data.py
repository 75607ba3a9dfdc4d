"""Small input tables for tests. All reviews, businesses and malformed records are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tonemill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

HOT_BUSINESS_ID = 2**40
POSITIVE_WORDS = [
    "отличната",
    "отлично",
    "чудесните",
    "вкусната",
    "Супер",
    "топлото",
    "great",
    ":)",
    ":-D",
]
NEGATIVE_WORDS = [
    "ужасната",
    "ужасно",
    "студените",
    "бавното",
    "мръсната",
    "awful",
    ":(",
    "=\\",
]
FILLER_WORDS = [
    "храната",
    "виното",
    "цените",
    "вата",
    "не",
    "и",
    "Беше",
    "10",
    "х",
    "товата",
    "мястото",
]
EDGE_CASE_MESSAGES = [
    None,
    "",
    "   ",
    "null",
    ":) :)))",
    "не и БЕШЕ",
    'a~b "c" \\ d\\',
    '"',
    " отлично \r\n\tхраната\x0b \n",
    "ви\u0301ното_½ ５０ x:Py :=) 😀\u00a0чудесните\u2028мястото",
    "х х х",
    "товата товата товата",
    "отлично храната " * 700,
    "ужасно" * 3000 + "ната",
    "${user.name} it's",
]

_random = random.Random(7)


def _random_message(rating: int | None) -> str:
    sentiment_words = POSITIVE_WORDS if (rating or 0) > 3 else NEGATIVE_WORDS
    word_pool = sentiment_words * 3 + POSITIVE_WORDS + NEGATIVE_WORDS + FILLER_WORDS * 2
    return _random.choice([" ", ", ", "! "]).join(
        _random.choices(word_pool, k=_random.randint(1, 9))
    )


def _random_rating() -> int | None:
    return _random.choice([5, 5, 5, 5, 4, 4, 1, 1, 2, 2, 3, -1, 0, 10, None])


def _random_business_id() -> int | None:
    return _random.choice([HOT_BUSINESS_ID] * 5 + [1, 2, 3, 4, 5, 99, None])


def _random_timestamp(start: datetime, hours: int) -> datetime | None:
    return (
        None
        if _random.random() < 0.05
        else start + timedelta(hours=_random.randrange(0, hours, 6))
    )


def _generate_reviews() -> list[tuple]:
    rated_messages = [
        (rating, _random_message(rating))
        for rating in (_random_rating() for _ in range(260))
    ]
    rated_messages += [
        (rating, message) for message in EDGE_CASE_MESSAGES for rating in (5, 1, None)
    ]
    rated_messages += [(5, "ужасно бавното")] * 20
    return [
        (
            3 * i - 50,
            _random.choice([7, 7, 7, 8, 9, 10, None]),
            rating,
            _random_business_id(),
            message,
            _random_timestamp(datetime(2023, 10, 1), 24 * 200),
        )
        for i, (rating, message) in enumerate(rated_messages)
    ]


def _generate_rated_texts() -> list[tuple]:
    ratings = _random.choices([5, 5, 4, 1, 2, 3, -1], [6, 6, 4, 6, 4, 1, 1], k=240)
    rows = [
        (_random.choice(["train", "train", "test"]), rating, _random_message(rating))
        for rating in ratings
    ]
    rows += [
        (dataset, 4, message)
        for message in EDGE_CASE_MESSAGES
        for dataset in ("train", "test")
    ]
    rows += [("spare", 5, "отлично")]
    return [(2**33 + 2 * i, *row) for i, row in enumerate(rows)]


def _generate_comments() -> list[tuple]:
    messages = [
        _random_message(_random.choice([1, 5])) for _ in range(150)
    ] + EDGE_CASE_MESSAGES
    start = datetime(2025, 1, 1)
    rows = [
        (
            1000 - i,
            _random_business_id(),
            message,
            _random_timestamp(start, 24 * 28),
            start + timedelta(hours=i),
        )
        for i, message in enumerate(messages)
    ]
    rows += rows[:20] + [rows[30]] * 5
    _random.shuffle(rows)
    return rows


def _make_business_xml(
    business_id: object, category: str, cities_xml: str = "", reviews: int = 0
) -> str:
    reviews_xml = "".join(
        f"<review><date>x</date><user_id>{user_id}</user_id><rating>{rating or ''}</rating>"
        f"<message>{escape(_random_message(rating))}</message></review>"
        for user_id, rating in enumerate(_random_rating() for _ in range(reviews))
    )
    return (
        f'<business><id>{business_id}</id><name> Place "{business_id}" ~ &amp; co\t</name>'
        f"<category>{category}</category>{cities_xml}<reviews>{reviews_xml}</reviews></business>"
    )


EDGE_CASE_RECORD = """<?xml version="1.0"?>
<business>
  <id>+4</id><category>
    care </category><tags><id>77</id></tags>
  <cities><city>A</city><city/></cities><cities/><cities><city> Old
 Town </city><city>A </city></cities>
  <review><user_id>1</user_id><message>outside any wrapper</message></review>
  <reviews>
    <review><user_id>1</user_id><rating>5</rating><message> good&#13;
        food </message><likes>2</likes></review>
    <review><user_id>guest</user_id><rating/><message>no user</message></review>
    <review><user_id>2</user_id><rating/><message><![CDATA[a~b "c" <d>]]> &lt;e</message></review>
    <review/>
  </reviews>
  <reviews/>
  <reviews>
    <review><user_id>3</user_id><rating> 4</rating><message>padded rating</message></review>
    <review><user_id>4</user_id><rating>2147483648</rating></review>
    <review><user_id>99999999999999999999</user_id><rating>1</rating></review>
    <review><user_id>-5</user_id></review>
    <review><user_id>6</user_id><rating>-1</rating><message>null</message></review>
  </reviews>
</business><!-- end -->
"""

RECORDS = [
    _make_business_xml(
        HOT_BUSINESS_ID, "old trade", "<cities><city>Z</city></cities>", reviews=90
    ),
    _make_business_xml(
        HOT_BUSINESS_ID,
        "храна &amp; вино",
        "<cities><city>A</city><city>B</city></cities>",
        60,
    ),
    _make_business_xml(
        1, "храна &amp; вино", "<cities><city> A</city><city>a</city></cities>", 30
    ),
    _make_business_xml(2, " ", "<cities><city>B</city></cities>", 20),
    _make_business_xml(3, "007"),
    _make_business_xml(3, "007"),
    EDGE_CASE_RECORD,
    _make_business_xml("b-5", "care", reviews=2),
    _make_business_xml(" 5", "care"),
    _make_business_xml(5, "care", reviews=2)[:-30],
    _make_business_xml(5, "1 & 2"),
    _make_business_xml(5, "care") + "junk",
    _make_business_xml(5, "care") + "<more/>",
    _make_business_xml(5, "care") * 2,
    "<business/>",
    "",
    None,
]

STEM_RULE_LINES = [
    "ата ==> а 10",
    "ната ==> н 5",
    "та ==> т 7",
    "ите ==> и 1",
    "ото ==> о 4",
    "ото\t==>\tот\t3",
    "ото ==> я 1",
    "ните ==> н 02",
    "но ==> н 9",
    "но ==> х 9\n",
    "ер  ==> е 9",
    "ЕР ==> е 9",
    "not a rule",
    "",
]

LEXICON_LINES = {
    "corpus": [
        "отличн\t2",
        "чудесн\t 1.5 ",
        "вкусн\t-1",
        "вкусн\t+.75\textra",
        "вкусн\t0,5",
        "ужасн\t-25E-1",
        "студен\t-1.",
        "храна\t0",
        "Супер\t3",
        "бавнот\tNaN",
        "мръсн\t1e999",
        "",
        "мястот",
        ":)\t9",
    ],
    "translated": [
        "great\t1\t9\t1",
        "awful\t-2\t1\t9",
        "отличн храна\t4",
        "ужасн\t0.25",
        '"х\t1',
        "\t1",
    ],
    "curated": ["отличн\t0.5", "ужасн\t0.5", "nowhere\t-1"],
    "emoticon": [
        ":)\t1",
        ":-D\t 1.0 ",
        ":(\t1",
        ":(\t-1",
        "=\\\t-0.5",
        "=)\t1",
        ":P\t2",
        "храна\t1",
    ],
}

SOURCE_LINES = [
    "great\t2.0\t9\t1",
    "nice\t-1.0\t6\t3",
    "",
    "lol\t0.5\t4\t3",
    "poor\t -1e0 \t2\t6\tmore",
    "bad\t0,5\t1\t1",
    "odd\t1\t 1\t1",
    "short\t1",
    '"q\t3\t+1\t0',
    "tab\t0\t1\t1",
    "cold\t-2\t1\t7",
    "worst\t-2.0\t1\t9",
]
TRANSLATIONS = [
    "Отличната",
    "отлично",
    "нещо",
    " \t",
    "Много Ужасната",
    "лошо",
    "странно",
    "късо",
    '"вкусната" ',
    "а\tб",
    "студените",
]

_TERMS = [
    "отличн",
    "ужасн",
    "храна",
    "отличн храна",
    "ужасн бавнот",
    "винот",
    "never seen",
    "10",
    "супер",
]

TABLES = {
    "reviews": _generate_reviews(),
    "business_dump": [(10 * i + 1, record) for i, record in enumerate(RECORDS)],
    "review_lines": list(
        enumerate(
            [f"{i}~{_random_rating()}~1~{_random_message(5)}" for i in range(600)]
            + [
                "",
                "1~5~2",
                "1~5~2~",
                '1~5~2~""',
                "x~+5~ 2~a~b",
                '1~4.5~2~"a~b ""c"""',
                '1~1~2~"a"b"',
            ]
            + [
                '1~2~2~"a~b',
                '1~2~2~"',
                "1~99999999999~2~ a\\ ",
                "~1~~~a",
                '1~5~2~"' + 'a""' * 9000 + '"',
            ]
        )
    ),
    "rated_texts": _generate_rated_texts(),
    "comment_feed": _generate_comments(),
    "source_lexicon_lines": [
        (2**35 + i**3, line) for i, line in enumerate(SOURCE_LINES)
    ][::-1],
    "translation_lines": [(7 * i, line) for i, line in enumerate(TRANSLATIONS)],
    "stop_words": [
        (word,)
        for word in ["не", "и", "и", "БЕШЕ", "", "вата ", "това", "it's", "${x}\\"]
    ],
    "stem_rule_lines": list(enumerate(STEM_RULE_LINES))[::-1],
    "lexicon_lines": [
        (i, *entry)
        for i, entry in enumerate(
            (name, line) for name in LEXICON_LINES for line in LEXICON_LINES[name]
        )
    ][::-1],
    "saved_vocabulary": [(term, index, 3 + index) for index, term in enumerate(_TERMS)],
    # Features 9 and 26 have no weight row, feature 23 has zero weight, and feature 40 has no vocabulary term.
    "saved_weights": [
        (index, _random.randint(-2, 6) / 16) for index in range(18) if index != 9
    ]
    + [
        (18, 0.5),
        (19, -0.5),
        (20, 0.5),
        (21, 0.25),
        (22, -1.0),
        (23, 0.0),
        (24, 2.0),
        (25, 0.5),
        (40, 1.0),
    ],
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **overrides: list[tuple]) -> str:
    """Write all sample tables, applying any per-table row overrides, and return the directory path."""
    for name, rows in {**TABLES, **overrides}.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
