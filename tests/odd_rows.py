"""Edge-case rows for every table that grows. All texts, addresses and malformed lines here are synthetic."""

from __future__ import annotations

from itertools import cycle

from tests.support import make_timestamp

LONG_TEXT = " ".join(f"flitholk w{i % 37} not makrov" for i in range(400))

TEXTS = [
    None,
    "",
    " \t ",
    "@only",
    "the and of",
    "@ab&amp;cd ef",
    "rock&amp;roll &; &ltgt; &nbsp; &#39; &amp;gt; &AMP;",
    "mail bob@example.com or @Bob and @BOB",
    "İstanbul Kelvin café naïve snake_case 007 null \U0001f642",
    'comma, "quote" ""twice"" back\\slash \\" end\\',
    "line\nfeed, carriage\rreturn, both\r\n",
    "\r",
    '"',
    "# no comment",
    "  NULL  ",
    "flitholk flitholk FLITHOLK #flitholk",
    LONG_TEXT,
]

_LABEL_VALUES = [
    *("1", "0", " 1", "-0", "1.0", "+1", "0.", "1e0"),
    *("\t1", "1\n", "1d", "0x1", "Infinity", "1e999", ".5", None),
    "1",
]

_STREAM_ROWS = [
    *(
        (i, None, None, make_timestamp(minutes=i - 14_100), text)
        for i, text in enumerate(TEXTS)
    ),
    # Skew: one account sends a third of the feed at the same few timestamps, and one post ID is duplicated 100 times.
    *(
        (
            post_id,
            7,
            make_timestamp(-230),
            make_timestamp(-230, seconds=post_id % 3),
            text,
        )
        for post_id, text in zip(range(100, 600), cycle(TEXTS[:-1]))
    ),
    *[(100, 8, make_timestamp(-230), make_timestamp(-225), "makrov again")] * 100,
    # Arrival delays at and just beyond the ten-minute boundary, both positive and negative.
    *(
        (
            700 + i,
            9,
            make_timestamp(-220, seconds=-delay),
            make_timestamp(-220),
            f"delay{i} " * 90,
        )
        for i, delay in enumerate((600, 600.000001, -600, -600.000001))
    ),
    # Posts after a gap longer than the window, around a DST change in the session time zone; the last is a stop word.
    (800, 9, make_timestamp(5, 29), make_timestamp(5, 29, 59.999999), "bejash early"),
    (801, 9, make_timestamp(5, 30), make_timestamp(5, 30), "bejash late"),
    (802, 9, make_timestamp(5, 33), make_timestamp(5, 33), "the"),
]

_CSV_LINES = [
    b"1,1,on the first line",
    b"ItemID,Sentiment,SentimentText",
    b"",
    b"\r",
    b"2,0,plain \\ text \r",
    b"3,0,two returns\r\r",
    b'"4"," 1.0 ","a ""quoted"", text"',
    b'5,1,""',
    b"6,1,",
    b"7,1",
    b"8,1,one, comma",
    b'9,1,stray " quote',
    b'10,1,"unclosed',
    b'11,1,"closed" early',
    b"1234567890123456789,1,long id",
    b" 12,1,padded id",
    b"13,2,other class",
    b"14,NaN,no number",
    b"015,-0,caf\xe9 \x85 caf\xc3\xa9\x85",
    b'16,1,"' + b'long "" ' * 5000 + b'"',
]

_LOG_ROWS = [
    *((i, "svc", 1, "12-31 23:59", text, i % 2) for i, text in enumerate(TEXTS)),
    # Conflicting predictions in the latest batch; a truncated record after a valid one; a post with no valid record.
    (50, "logistic", 3, "01-01 00:01", "b", 0),
    (50, "logistic", 3, "01-01 00:01", "a", 1),
    (50, "svc", 2, "01-01 00:00", None, 0),
    (50, "svc", 3, "01-01 00:01", "", None),
    (51, "perceptron", 5000, "01-04 11:19", None, 7),
    (52, "svc", 3, "01-01 00:01", "even split", 0),
    *[(52, "perceptron", 3, "01-01 00:01", "even split", 1)] * 250,
]

_HAND_LABEL_ROWS = [
    *((-1 - i, i, make_timestamp(1), 1, text) for i, text in enumerate(TEXTS)),
    # Tied timestamps, a later "unsure" label, and labels with no matching post in the prediction log.
    (-100, 50, make_timestamp(2), 0, "flitholk"),
    (-101, 50, make_timestamp(2), 1, None),
    (-102, 50, make_timestamp(3), 2, "unsure"),
    (-103, None, make_timestamp(3), 1, "no post"),
    (-104, 999, make_timestamp(3), 1, "never logged"),
]

_VECTOR_LINES = [
    "flitholk" + " 1e-2" * 200,
    "flitholk" + " 0.5" * 199,
    "makrov" + " 0.5" * 199 + " 1e999",
    "makrov" + " 0.5" * 199 + " 1f",
    "makrov" + " 0.5" * 200 + " ",
    "makrov " + " 0.5" * 199,
    "w1" + " -.5 +1." * 100,
    "W2" + " 1" * 200,
]

ROWS_BY_TABLE = {
    "stream_posts": _STREAM_ROWS,
    "train_posts": [
        (-1 - i, *row) for i, row in enumerate(zip(_LABEL_VALUES, TEXTS, strict=True))
    ],
    "test_posts": [(-1 - i, text) for i, text in enumerate(TEXTS)],
    "labelled_lines": [
        (-line_no, "odd.csv", line_no, raw)
        for line_no, raw in enumerate(_CSV_LINES, start=1)
    ],
    "prediction_log": _LOG_ROWS,
    "hand_labels": _HAND_LABEL_ROWS,
    "vector_lines": list(enumerate(_VECTOR_LINES, start=1_000_000)),
}
