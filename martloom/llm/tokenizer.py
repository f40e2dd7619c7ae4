"""A ``tokenizers`` file as tasks use it: loaded once per worker, and asked about each word as seldom as possible.

Token ids travel between operators as binary columns of little-endian unsigned 32-bit integers.
"""

import os
import string
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martloom.llm.ragged import Ragged, lengths_to_offsets, splitmix64, split_words

ID = np.dtype("<u4")

_WHITESPACE = " \t\n\v\f\r"
# With 16-bit ids, an entry takes 32 bytes and the cache 32 MB per worker. Longer words seldom repeat.
_CACHE_SLOTS = 2**20
_MAX_CACHED_BYTES = 16
_MAX_CACHED_IDS = 7
_MAX_LATIN_CODE_POINT = 0x17F


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def load_codec(path: str) -> "Codec":
    """The tokenizer at ``path``, which every executor must be able to open."""
    return Codec(Tokenizer.from_file(path))


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def _separate_punctuation(texts: pa.Array, marks: str) -> pa.Array:
    """Put a space between an ASCII letter and any of ``marks``, which leaves far fewer distinct words."""
    text = Ragged.from_binary(texts)
    stops = 1 + np.flatnonzero(_character_mask(text.values[1:], marks))
    stops = stops[_character_mask(text.values[stops - 1], string.ascii_letters)]
    spaced = Ragged(
        np.insert(text.values, stops, ord(" ")),
        text.offsets + np.searchsorted(stops, text.offsets),
    )
    return spaced.to_binary().view(pa.large_string())


class Codec:
    """Encodes and decodes whole batches exactly as the tokenizer does without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """The ids of every text, followed by ``end_id`` if one is given. Null is the empty text."""
        if self._drops_white_space:
            words, vocabulary = split_words(_separate_punctuation(texts, self._stops))
            by_word = self._word_ids(vocabulary).take(words.values)
            ids = Ragged(by_word.values, by_word.offsets[words.offsets])
        else:
            ids = Ragged.of(
                [self.encode_one(text or "") for text in texts.to_pylist()], ID
            )
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """The text of every row of ids, special tokens included. Unknown ids are skipped."""
        if self._tokenizer.decoder is None and ids.values.max(initial=0) < len(
            self._tokens
        ):
            tokens = pa.ListArray.from_arrays(
                ids.offsets.astype(np.int32), self._tokens.take(ids.values)
            )
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in ids
            ],
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """The tokens by id, up to the first id that has none."""
        tokens = [
            self._tokenizer.id_to_token(number)
            for number in range(self._tokenizer.get_vocab_size())
        ]
        return pa.array(tokens[: [*tokens, None].index(None)], pa.string())

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether white space only parts words, so that a text's ids are those of its words in turn."""
        words = ["An", "example", "'s", "12", "?!", ".", "end"]
        apart = np.concatenate([self.encode_one(word) for word in words])
        is_dropped = all(
            np.array_equal(self.encode_one(gap.join(["", *words, ""])), apart)
            for gap in _WHITESPACE
        )
        return is_dropped and set(_WHITESPACE).isdisjoint("".join(self.added_tokens))

    @cached_property
    def _stops(self) -> str:
        """The ASCII punctuation at which the tokenizer itself always ends a word."""
        marks = (
            mark
            for mark in string.punctuation
            if mark not in "".join(self.added_tokens)
        )
        return "".join(
            mark for mark in marks if self._pieces(f"a{mark}s")[:1] == self._pieces("a")
        )

    def _pieces(self, word: str) -> list[str]:
        """What the tokenizer's model gets to see of a word."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        word = word if normalizer is None else normalizer.normalize_str(word)
        return (
            [word]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(word)]
        )

    @cached_property
    def _cache(self) -> np.ndarray:
        """A table of fixed size in which a word has one slot and takes it over from the word before."""
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        entry = [
            ("word", f"S{_MAX_CACHED_BYTES}"),
            ("size", "u1"),
            ("count", "u1"),
            ("ids", id_type, _MAX_CACHED_IDS),
        ]
        return np.zeros(_CACHE_SLOTS, entry)

    def _word_ids(self, words: pa.Array) -> Ragged:
        """The ids of distinct, non-empty words: from the cache, or else from the tokenizer."""
        sizes = pc.binary_length(words).to_numpy()
        keys = (
            words.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .astype(f"S{_MAX_CACHED_BYTES}")
        )
        slots = np.zeros(len(keys), np.uint64)
        for eight_bytes in keys.view(np.uint64).reshape(-1, _MAX_CACHED_BYTES // 8).T:
            slots = splitmix64(slots ^ eight_bytes)
        slots = (slots % _CACHE_SLOTS).astype(np.int64)
        entries = self._cache.take(slots)
        is_known = (entries["word"] == keys) & (entries["size"] == sizes)
        unknown = np.flatnonzero(~is_known)
        fresh = self._ask(words.take(unknown).to_numpy(zero_copy_only=False).tolist())
        self._remember(slots[unknown], keys[unknown], sizes[unknown], fresh)

        counts = np.where(is_known, entries["count"], 0).astype(np.int64)
        known_ids = entries["ids"][np.arange(_MAX_CACHED_IDS) < counts[:, None]]
        counts[unknown] = fresh.lengths
        from_cache = np.repeat(is_known, counts)
        ids = np.empty(len(from_cache), ID)
        ids[from_cache], ids[~from_cache] = known_ids, fresh.values
        return Ragged(ids, lengths_to_offsets(counts))

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """How the model gets to see each Latin letter, if words of them reach it whole and letter by letter."""
        letters = [
            letter
            for letter in map(chr, range(_MAX_LATIN_CODE_POINT + 1))
            if letter.isalpha()
        ]
        alphabet = "".join(
            letter for letter in letters if len(self._pieces(letter)) == 1
        )
        spelling = {ord(letter): self._pieces(letter)[0] for letter in alphabet}
        is_plain = all(
            self._pieces(word) == [word.translate(spelling)]
            for word in (alphabet, alphabet[::-1])
        )
        return (
            spelling
            if is_plain and not any(token.isalpha() for token in self.added_tokens)
            else {}
        )

    def _ask(self, words: list[str]) -> Ragged:
        """Words of Latin letters go straight to the tokenizer's model, which is three times as fast."""
        spelling = self._spelling
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        is_latin = set(map(chr, spelling)).issuperset
        ids, offsets = [], [0]
        for word in words:
            if is_latin(word):
                ids += [token.id for token in tokenize(word.translate(spelling))]
            else:
                ids += encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return Ragged(np.array(ids, ID), np.array(offsets, np.int64))

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, sizes: np.ndarray, ids: Ragged
    ) -> None:
        fitting = np.flatnonzero(
            (sizes <= _MAX_CACHED_BYTES) & (ids.lengths <= _MAX_CACHED_IDS)
        )
        entries = np.zeros(len(fitting), self._cache.dtype)
        entries["word"], entries["size"], entries["count"] = (
            keys[fitting],
            sizes[fitting],
            ids.lengths[fitting],
        )
        entries["ids"][np.arange(_MAX_CACHED_IDS) < entries["count"][:, None]] = (
            ids.take(fitting).values
        )
        self._cache.put(slots[fitting], entries)
