"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` library JSON file."""

import json
import os
from dataclasses import dataclass
from enum import StrEnum
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that the byte-level pre-tokenizer splits into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Non-ASCII code points, excluding surrogates. Higher planes have no letters, numbers or spaces.
_CODE_POINTS = (range(0x80, 0xD800), range(0xE000, 0x20000), range(0x20000, 0x40000))


class CharClass(StrEnum):
    """Character classes used to split text into words. Each value is an example character."""

    LETTER = "a"
    NUMBER = "0"
    OTHER = "!"
    SPACE = "\t"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A tokenizer's subword pieces and the BPE merges that build them from bytes."""

    digest: str
    pieces: list[bytes]
    byte_ids: list[int]
    # Maps a pair of token ids to its merge rank and merged token id.
    merges: dict[tuple[int, int], tuple[int, int]]
    # Special tokens, always encoded as a single token, ordered longest first.
    specials: dict[bytes, int]

    def merge(self, word: bytes) -> list[int]:
        """Encode a word's bytes as token ids by merging the lowest-ranked pair until none remains.

        A heap of pairs over a linked list keeps this near-linear, even for multi-megabyte words.
        """
        ids = [*map(self.byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(ids)))
        get_merge = self.merges.get
        heap = [
            (candidate, pos)
            for pos, candidate in enumerate(map(get_merge, zip(ids, ids[1:])))
            if candidate
        ]
        heapify(heap)
        while heap:
            best_merge, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_merge((ids[pos], ids[right_pos])) is not best_merge:
                continue
            ids[pos], ids[right_pos] = best_merge[1], None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            if candidate := get_merge((ids[prev_pos[pos]], ids[pos])):
                heappush(heap, (candidate, prev_pos[pos]))
            if candidate := get_merge((ids[pos], ids[next_pos[pos]])):
                heappush(heap, (candidate, pos))
        return [token for token in ids if token is not None]


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer file by absolute path, or from ``directory`` (default: TOKENIZER_DIR).

    Executors do not need access to the file. Truncation and padding settings are ignored.
    Raises ``ValueError`` unless the tokenizer is plain byte-level BPE.
    """
    content = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
    config = json.loads(content)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(_byte_to_unicode_table())}
    pieces = [b""] * (max([*vocab.values(), *added_tokens.values()]) + 1)
    for token, token_id in (vocab | added_tokens).items():
        is_byte_encoded = char_to_byte.keys() >= set(token)
        pieces[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    merges = {}
    for rank, pair in enumerate(config["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[left], vocab[right]] = rank, vocab[left + right]
    return Vocabulary(
        digest=sha256(content).hexdigest(),
        pieces=pieces,
        byte_ids=[vocab[char] for char in char_to_byte],
        merges=merges,
        specials={
            token.encode(): added_tokens[token]
            for token in sorted(added_tokens, key=len, reverse=True)
        },
    )


@cache
def kind_of(character: str) -> CharClass:
    """Return the class that the ``tokenizers`` library assigns to a character.

    Queries the library directly because its Unicode tables are newer than Python's and the JVM's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        char_class
        for char_class in CharClass
        if len(pre_tokenize(char_class.value + character)) == 1
    )


@cache
def ranges_of_kinds() -> dict[CharClass, list[tuple[str, str]]]:
    """Return the non-ASCII ranges of each character class as inclusive (first, last) pairs."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    ranges = {char_class: [] for char_class in CharClass}
    for code_points in _CODE_POINTS:
        characters = "".join(map(chr, code_points))
        for _, (start, end) in pre_tokenize(characters):
            ranges[kind_of(characters[start])].append(
                (characters[start], characters[end - 1])
            )
    return ranges


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_plain_special, config["added_tokens"]))
    )


def _is_plain_special(token: dict) -> bool:
    is_context_sensitive = token["single_word"] or token["lstrip"] or token["rstrip"]
    return not is_context_sensitive and kind_of(token["content"][0]) is CharClass.OTHER
