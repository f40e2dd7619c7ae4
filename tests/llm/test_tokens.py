"""Tests for encoding, token files and packing, using the tokenizers library on full texts as the reference."""

import random
import string
from collections import Counter, defaultdict
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martloom.llm import bpe
from martloom.llm.packing import attention_cost, pack, plan_steps
from martloom.llm.ragged import Ragged
from martloom.llm.token_files import (
    decode_streams,
    read_token_files,
    encode_streams,
    write_token_files,
)
from martloom.llm.tokenizer import ID, load_codec, resolve_tokenizer_path
from tests.llm.texts import make_documents_df, make_edge_case_rows, deduplicate_by_id
from tests.support import to_multiset

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)
# Fragments whose tokenization depends on the adjacent characters.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "re",
    "ll",
    "a",
    "the",
    "ing",
    "7",
    "!",
    "...",
    "e",
    "́",
    "̣",
    "ᄀ",
    "ᅡ",
]
EDGE_CASE_FRAGMENTS += [
    "ᆨ",
    "İ",
    "Σ",
    "語",
    "🙂",
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
]
EDGE_CASE_FRAGMENTS += [",", ".", "É", "ß", "ŉ", "ſ", "ª", "J", "\x00", " "]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID).tolist()


def make_edge_case_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(
        rng.choice(EDGE_CASE_FRAGMENTS) * rng.choices([1, 3, 300], [90, 9, 1])[0]
        for _ in range(num_fragments)
    )


@PARAMETRIZE_TOKENIZERS
def test_cached_codec_matches_reference_tokenizer(name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    codec = load_codec(path)
    texts = [make_edge_case_text(rng, rng.randrange(30)) for _ in range(500)] + [
        "x" * 24,
        "x" * 25,
        "x\x00",
        "x",
    ]
    latin_chars = [*map(chr, range(0x250)), *string.printable * 9]
    texts += ["".join(rng.choices(latin_chars, k=200)) for _ in range(500)]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in ("cold", "warm"):
        ids = codec.encode(pa.array(["left out", *texts])[1:])
        assert [row.tolist() for row in ids] == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@PARAMETRIZE_TOKENIZERS
def test_concatenated_chunks_match_full_encoding_at_any_split_point(name):
    rng = random.Random(2)
    codec = load_codec(resolve_tokenizer_path(name))
    texts = [make_edge_case_text(rng, 300) for _ in range(80)] + [
        "ab" * 1501,
        "a" + "́" * 2000 + "̣",
        "x" + " " * 999,
    ]
    for text in texts:
        boundaries = [0, *sorted(rng.sample(range(1, len(text)), 3)), len(text)]
        chunks = [
            bpe.EncodedText(text[start:end], codec.encode_one(text[start:end]))
            for start, end in pairwise(boundaries)
        ]
        assert (
            reduce(partial(bpe.concatenated, codec), chunks).ids.tolist()
            == codec.encode_one(text).tolist()
        )


def test_concatenating_prose_reencodes_only_a_small_window(
    prose, tokenizer, monkeypatch
):
    codec, encode_calls = load_codec(tokenizer), []
    left, right = (
        bpe.EncodedText(text, codec.encode_one(text))
        for text in (prose.text(5000), prose.text(5000))
    )
    monkeypatch.setattr(
        codec,
        "encode_one",
        lambda text, original=codec.encode_one: encode_calls.append(text)
        or original(text),
    )
    bpe.concatenated(codec, left, right)
    assert sum(map(len, encode_calls)) <= 512


def test_document_encoding_and_decoding_match_reference_tokenizer(
    spark, prose, tokenizer, plain_ids
):
    rows = make_edge_case_rows(prose) + [
        (None, prose.text(900)),
        (None, prose.text(900)),
        (1, "x" * 2001),
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, rows, "ids", "leaf", "digest"),
        tokenizer,
        leaf_chars=1000,
    )
    actual = [
        (row.doc_id, tuple(unpack_token_ids(row.ids)), row.decoded)
        for row in bpe.decode(encoded_df, tokenizer).collect()
    ]
    decode = partial(Tokenizer.from_file(tokenizer).decode, skip_special_tokens=False)
    assert to_multiset(actual) == to_multiset(
        (doc_id, tuple(ids := plain_ids(text)), decode(ids))
        for doc_id, text in deduplicate_by_id(rows)
    )


def test_encode_streams_produces_expected_bytes():
    control, data = encode_streams(
        Ragged.of([np.array([1, 0x0302, 0x060504, 0x0A090807, 11], ID)], ID)
    )
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [*range(1, 12), 0, 0, 0]


def test_stream_encoding_round_trips_across_lengths_and_byte_widths():
    rng = np.random.default_rng(0)
    boundary_values = np.array(
        [0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1], ID
    )
    rows = Ragged.of(
        [
            rng.choice(boundary_values, length)
            for length in (0, 1, 2, 3, 4, 5, 0, 1000, 0)
        ],
        ID,
    )
    decoded = decode_streams(*encode_streams(rows), rows.lengths)
    assert [row.tolist() for row in decoded] == [row.tolist() for row in rows]


def test_token_files_preserve_order_and_rank_ids_by_frequency(
    spark, prose, tokenizer, plain_ids, tmp_path
):
    rows = [(i, prose.text(i % 9)) for i in range(60)] + make_edge_case_rows(prose)
    write_token_files(
        make_documents_df(spark, rows, "shard", "start", "ids"),
        str(tmp_path),
        tokenizer,
        end_id=1,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, (*plain_ids(text), 1)) for doc_id, text in deduplicate_by_id(rows)
    ]
    assert to_multiset(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in actual
    ) == to_multiset(expected)
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    files = sorted(tmp_path.glob("tokens/*/*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in expected
    ]
    token_counts = Counter(token for _, ids in expected for token in ids)
    ranked_ids = pq.read_table(tmp_path / "ranks").sort_by("rank")["id"].to_pylist()
    assert ranked_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_plan_steps_fills_long_tier_gaps_from_shorter_tiers():
    steps = list(plan_steps([13, 3, 4, 9, 5, 3, 3], tiers=[4, 16], step_size=2))
    lengths = [
        (tier, [[segment.length for segment in window] for window in windows])
        for tier, windows in steps
    ]
    assert lengths == [(16, [[13, 3], [9, 5, 2]]), (4, [[4], [3, 1]])]


def test_plan_steps_uses_all_tiers_limits_splits_and_balances_cost():
    rng = random.Random(3)
    lengths = [1 + int(rng.lognormvariate(6, 1.1)) for _ in range(3000)]
    steps = list(plan_steps(lengths, (512, 1024, 2048, 4096), step_size=8))
    assert {tier for tier, _ in steps} == {512, 1024, 2048, 4096}
    assert all(len(windows) == 8 for _, windows in steps[:-1])
    assert sum(len(window) for _, windows in steps for window in windows) < 1.3 * len(
        lengths
    )
    costs = [[attention_cost(window) for window in windows] for _, windows in steps]
    assert sum(map(sum, costs)) > 0.97 * sum(len(step) * max(step) for step in costs)


def test_pack_places_every_token_once_without_gaps(spark, prose, tokenizer, plain_ids):
    rows = [
        (i, prose.text(prose.choice([3, 30, 100, 400]))) for i in range(300)
    ] + make_edge_case_rows(prose)
    rows = [row for row in rows if row[0] is not None] + [(None, "no id")]
    docs_df = make_documents_df(spark, rows, "shard", "offset", "tier")
    segments = pack(
        docs_df,
        tokenizer,
        end_id=2,
        tiers=(128, 1024),
        step_size=4,
        shard_bytes=200_000,
    ).collect()
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    sequences_by_step = defaultdict(set)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.length) == (
            len(ids_by_doc[segment.doc_id]),
            len(unpack_token_ids(segment.ids)),
        )
        ids_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)
    assert ids_by_doc == {
        doc_id: [*plain_ids(text), 2] for doc_id, text in deduplicate_by_id(rows)
    }
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id, segment.tier]
        assert segment.doc_tokens == len(ids_by_doc[segment.doc_id])
        sequence_lengths[segment.sequence_id, segment.tier] += segment.length
        sequences_by_step[segment.step_id].add((segment.sequence_id, segment.tier))
    assert all(length <= tier for (_, tier), length in sequence_lengths.items())
    assert sum(length < tier for (_, tier), length in sequence_lengths.items()) <= 4
    assert all(
        len(step) <= 4 and len({tier for _, tier in step}) == 1
        for step in sequences_by_step.values()
    )
    repacked_df = pack(
        docs_df.repartition(5),
        tokenizer,
        end_id=2,
        tiers=(128, 1024),
        step_size=4,
        shard_bytes=200_000,
    )
    assert to_multiset(repacked_df) == to_multiset(segments)


def test_empty_input_returns_no_rows(spark, tokenizer, tmp_path):
    empty_df = make_documents_df(spark, [])
    write_token_files(empty_df, str(tmp_path), tokenizer, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert bpe.decode(bpe.encode(empty_df, tokenizer), tokenizer).collect() == []
    assert pack(empty_df, tokenizer, end_id=2).collect() == []
