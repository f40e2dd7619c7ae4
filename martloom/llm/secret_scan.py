"""Detect and redact credentials.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is evaluated only at its own keyword
hits, anchored at the start of the hit. Secrets with an embedded checksum are then validated to reduce false positives.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.llm.tasks import Columns, with_batch_columns

Span = tuple[str, int, int]

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Alphabet and generator coefficients of the Bech32 checksum (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keywords are matched against a lowercased copy of the text with every hex digit replaced by "0",
# so a run of digits can be used as an ordinary keyword.
_FOLD_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


def _fold_case_and_hex(text: str) -> str:
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")


def _is_valid_crc32(match: re.Match) -> bool:
    expected_crc = sum(
        _BASE62.index(digit) * 62**exponent
        for exponent, digit in enumerate(reversed(match["checksum"]))
    )
    return zlib.crc32(match["body"].encode()) == expected_crc


def _is_valid_bech32(match: re.Match) -> bool:
    prefix = match["prefix"].lower().encode()
    data = match["data"].lower()
    checksum = 1
    for value in (
        *(byte >> 5 for byte in prefix),
        0,
        *(byte & 31 for byte in prefix),
        *map(_BECH32.index, data),
    ):
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def _is_valid_luhn(match: re.Match) -> bool:
    digits = [int(character) for character in reversed(match[0]) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Every match of ``pattern`` must begin with one of ``keywords``.

    Keywords are case-insensitive, and a hex digit in a keyword matches any hex digit.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", ("0" * 32,), r"[0-9a-f]{32,}"),
    Rule(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})\b",
        _is_valid_crc32,
    ),
    Rule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"(?P<prefix>AGE-SECRET-KEY-)1(?P<data>[02-9AC-HJ-NP-Z]{58})\b",
        _is_valid_bech32,
    ),
    Rule(
        "card",
        ("0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<![\w.-])[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])",
        _is_valid_luhn,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?)PRIVATE KEY-----[\sA-Za-z0-9+/=]+-----END \1PRIVATE KEY-----",
    ),
)


class Scanner:
    """Scans text for secrets using a keyword automaton and the compiled patterns of a set of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_fold_case_and_hex(keyword)].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return ``(kind, start, end)`` of each rule's leftmost non-overlapping valid matches, sorted by start, then rule."""
        matches = []
        last_match_end = [0] * len(self._rules)
        for end_index, (length, rule_ids) in self._automaton.iter(
            _fold_case_and_hex(text)
        ):
            start = end_index + 1 - length
            for rule_id in rule_ids:
                if start >= last_match_end[rule_id] and (
                    match := self._patterns[rule_id].match(text, start)
                ):
                    last_match_end[rule_id] = match.end()
                    if self._rules[rule_id].is_valid(match):
                        matches.append((start, rule_id, match.end()))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]


def _scan_batch(rules: Sequence[Rule], texts: pa.Array) -> Columns:
    scanner = Scanner(rules)
    return [[scanner.spans(text or "") for text in texts.to_pylist()]]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``.

    Offsets are in code points, and spans of different kinds may overlap. Each row is scanned in full and
    independently, in linear time and without a shuffle, so duplicate rows and rows with a null id are
    preserved. A null or empty text has no secrets. An existing ``secrets`` column is replaced.
    """
    return with_batch_columns(
        docs,
        partial(_scan_batch, rules),
        "secrets array<struct<kind:string, start:long, end:long>>",
        "text",
    )


def _redact_batch(rules: Sequence[Rule], placeholder: str, texts: pa.Array) -> Columns:
    scanner = Scanner(rules)
    redacted_texts = []
    counts = []
    for text in texts.to_pylist():
        spans = scanner.spans(text or "")
        parts = []
        cursor = 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        redacted_texts.append("".join([*parts, text[cursor:]]) if spans else text)
        counts.append(len(spans))
    return redacted_texts, counts


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans, and add or replace ``n_secrets``.

    All rows are preserved. Null texts and texts without secrets are unchanged.
    """
    return with_batch_columns(
        docs,
        partial(_redact_batch, rules, placeholder),
        "text string, n_secrets long",
        "text",
    )
