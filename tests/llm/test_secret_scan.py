"""Test the keyword-based secret scanner against running every regex over the full text.

All credentials, keys and card numbers in this file are fake test data.
"""

import random
import re
import string
import zlib

from martloom.llm.secret_scan import Rule, Scanner, find_secrets, redact_secrets
from tests.llm.texts import make_documents_df, make_edge_case_rows
from tests.support import to_multiset

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    "password",
    "PassWD",
    "secre",
    "token",
    "toKen",
    "ſecret",
    "api_key",
    "APIKEY",
    "AKIA",
    "akia",
    "token=",
]
FRAGMENTS += ["secret:", "=", ": ", " ", '"', "'", "\n"]
FRAGMENTS += ["0123456789abcdef", "ABCDEF", "deadbeef", "Z9Z9Z9", "x", "é", "🙂"]


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def detect_secret_kinds(text):
    return [kind for kind, _, _ in Scanner().spans(text)]


def test_basic_rules_match_full_regex_search():
    rng = random.Random(0)
    scanner = Scanner()
    seen_kinds = set()
    for _ in range(4000):
        text = "".join(rng.choices(FRAGMENTS, k=40))
        spans = [span for span in scanner.spans(text) if span[0] in REFERENCE_PATTERNS]
        assert spans == reference_secret_spans(text), text
        seen_kinds.update(kind for kind, _, _ in spans)
    assert seen_kinds == REFERENCE_PATTERNS.keys()


def test_rejected_match_still_consumes_input():
    assert detect_secret_kinds("token: token: 123456789") == []


def test_checksum_validation_rejects_false_positives():
    body = "MadeUpForThisTest0123456789xyz"
    base62_digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    token = (
        "ghp_"
        + body
        + "".join(
            base62_digits[zlib.crc32(body.encode()) // 62**exponent % 62]
            for exponent in range(5, -1, -1)
        )
    )
    # Dummy age key whose 32 bytes are all 0x42.
    age_key = (
        "AGE-SECRET-KEY-1GFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPQ4EGAEX"
    )
    text = f"{token} {age_key} 4111 1111 1111 1111, 4111111111111111."
    assert detect_secret_kinds(text) == ["registry_token", "age_key", "card", "card"]
    assert (
        detect_secret_kinds(
            text.replace("xyz", "xzy").replace("GFPQ", "GFPP").replace("4111", "4112")
        )
        == []
    )


def test_private_key_blocks_and_custom_rules():
    assert detect_secret_kinds(
        "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    ) == ["private_key"]
    assert Scanner([Rule("pin", ["PIN "], r"PIN \d{4}")]).spans(
        "pin 1234, PIN 1234"
    ) == [("pin", 10, 18)]


def test_scans_full_text_of_every_row(spark, prose):
    rows = make_edge_case_rows(prose) + [
        (1, "🙂" * 300_000 + " Secret = 'made-up-value'")
    ]
    result = find_secrets(make_documents_df(spark, rows, "secrets", "_work")).collect()
    expected = [
        (doc_id, tuple(reference_secret_spans(text or "")), "_work")
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.secrets)), row._work) for row in result
    ) == to_multiset(expected)
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_overlapping_secrets_become_one_placeholder(spark):
    rows = [
        (1, f"é token={'a1' * 20} and AKIA{'Q' * 16}."),
        (2, None),
        (3, ""),
        (None, "a token of thanks"),
    ]
    expected = [
        (1, "é [REDACTED] and [REDACTED].", 3),
        (2, None, 0),
        (3, "", 0),
        (None, "a token of thanks", 0),
    ]
    assert to_multiset(redact_secrets(make_documents_df(spark, rows))) == to_multiset(
        expected
    )
