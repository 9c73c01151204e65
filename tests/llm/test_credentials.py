"""Test secret detection. Every credential in this file is fake."""

import random
import re

from smeltery.llm.credentials import find_secrets
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents

_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0000000000"
FAKE_SECRET_KEY = "madeUp0/madeUp0+madeUp0/madeUp0+madeUp00"


def find_high_confidence_spans(text: str | None) -> list[tuple]:
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(_SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "AKIA",
        "0123456789ab",
        "c" * 20,
        ": ",
        *"=' 😀\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=120))) for doc_id in range(300)]
    rows += [
        *make_edge_case_documents(),
        (1, "token=token: abcdefgh"),
        *[(None, f"é {FAKE_ACCESS_KEY_ID}")] * 2,
    ]
    rows += [(2, "token=abcdefgh " * 20_000)]
    results = find_secrets(documents(spark, rows)).collect()
    high_confidence = [
        (row.doc_id, [span[:3] for span in row.spans if not span.weak])
        for row in results
    ]
    assert_same_rows(
        high_confidence,
        [(doc_id, find_high_confidence_spans(text)) for doc_id, text in rows],
    )
    assert {span[0] for _, spans in high_confidence for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_low_confidence_spans_require_nearby_supporting_match_in_scope(spark):
    login_spans = [("identifier", "user=ann"), ("password", "pwd=hunt3r")]
    cases = {
        "user=ann\npwd=hunt3r": login_spans,
        "user=ann" + " " * 200 + "pwd=hunt3r": login_spans,
        "user=ann" + " " * 201 + "pwd=hunt3r": [],
        "user=ann\r\n\r\npwd=hunt3r": [],
        "[one]\nuser=ann\n[two]\npwd=hunt3r": [],
        "user=ann host=db.example": [],
        "pwd=hunt3r pin=1234": [],
        f"see https://example.org/page and {FAKE_SECRET_KEY}": [],
        f"😀 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [("key", FAKE_SECRET_KEY)],
        "host: db.example:5432 password=longenough": [
            ("endpoint", "host: db.example:5432")
        ],
        "https://api.example/v1 token=longenough": [
            ("endpoint", "https://api.example")
        ],
        "postgres://ann:hunt3r@db.example/sales": [
            ("identifier", "ann"),
            ("password", "hunt3r"),
            ("endpoint", "db.example"),
        ],
        "user=ann pwd=hunt3r " * 3000: login_spans * 3000,
    }
    results = (
        find_secrets(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    for row, (text, expected) in zip(results, cases.items(), strict=True):
        assert [
            (s.kind, text[s.start : s.end]) for s in row.spans if s.weak
        ] == expected, text[:80]


def test_high_confidence_supporting_match_applies_to_entire_scope(spark):
    session_token_line = "aws_session_token = " + "made-up." * 80
    cases = {
        f"[default]\nid = {FAKE_ACCESS_KEY_ID}\n{session_token_line}\naws_secret_access_key = {FAKE_SECRET_KEY}": [
            ("key", FAKE_SECRET_KEY)
        ],
        FAKE_SECRET_KEY
        + " " * 5000
        + f"{FAKE_ACCESS_KEY_ID} {FAKE_ACCESS_KEY_ID}": [("key", FAKE_SECRET_KEY)],
        f"[one]\n{FAKE_ACCESS_KEY_ID}\n{session_token_line}\n[two]\n{FAKE_SECRET_KEY}": [],
        f"{session_token_line}\n{FAKE_SECRET_KEY}": [],
    }
    results = (
        find_secrets(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    for row, (text, expected) in zip(results, cases.items(), strict=True):
        assert [
            (s.kind, text[s.start : s.end]) for s in row.spans if s.weak
        ] == expected, text[:80]


def test_no_documents(spark):
    assert find_secrets(documents(spark, [])).collect() == []
