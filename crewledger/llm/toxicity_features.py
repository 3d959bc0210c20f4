"""Dense features for the toxicity model, computed on Arrow batches of full texts.

Word-level values are computed once per distinct word in a batch.
"""

from functools import reduce
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.tasks import sizes_to_offsets

FEATURES = (
    "offence_density",
    "insult_density",
    "word_density",
    "strong_word_density",
    "strongest_word",
    "stem_density",
    "strongest_stem",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you you're your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split()
# Digits and symbols used as substitutes for the letters they resemble.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STRONG_WEIGHT = 0.8

_PADDING_WORDS = 100
_STEM_LENGTHS = (3, 4, 5)
_PUNCTUATION = "".join(sorted(set(punctuation) - set(LEETSPEAK_MAP))) + "¡¿«»‘’“”„…–—"
_OBFUSCATION_PATTERN = r"\pL[013457@$*._-]+\pL|^[013457@$]\pL\pL"
_DEOBFUSCATION_TABLE = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("*._-"))


class Lexicon(NamedTuple):
    """Words and stems predictive of toxicity, with one column of weights in [0, 1] per variant.

    ``insults`` are lowercase words that count as offensive in every variant.
    """

    terms: pa.Array
    weights: np.ndarray
    insults: tuple[str, ...] = ()


class _Words(NamedTuple):
    """Dictionary-encoded words of a batch: each text's word count and each word's spelling index."""

    counts: np.ndarray
    spelling: np.ndarray
    # The remaining fields have one entry per distinct spelling.
    written: pa.Array
    bare: pa.Array
    disguised: pa.Array
    plain: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.fill_null(""))
        )
        words = word_lists.flatten().dictionary_encode()
        trimmed = pc.utf8_trim(words.dictionary, _PUNCTUATION)
        lower = pc.utf8_lower(trimmed)
        is_obfuscated = pc.match_substring_regex(lower, _OBFUSCATION_PATTERN)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in lower.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            lower, is_obfuscated, pa.array(deobfuscated, lower.type)
        )
        counts = word_lists.value_lengths().to_numpy()
        return cls(
            counts,
            words.indices.to_numpy(),
            words.dictionary,
            trimmed,
            is_obfuscated,
            normalized,
        )

    def stems(self) -> list[pa.Array]:
        """Return word prefixes for each stem length. The space prevents collisions with words."""
        prefixes = {
            length: pc.utf8_slice_codeunits(self.plain, 0, length)
            for length in _STEM_LENGTHS
        }
        return [
            pc.utf8_replace_slice(prefixes[length], 0, 0, f"{length} ")
            for length in prefixes
        ]


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct words and their stems, formatted as lexicon terms.

    A stem is emitted once per distinct word that has it, so a word family can be learned from a
    few texts, while repeating the same word has no effect.
    """
    words = _Words.of(texts)
    canonical_idx = pc.index_in(words.plain, words.plain).to_numpy()
    is_word = pc.not_equal(words.plain, "").to_numpy(zero_copy_only=False)[
        words.spelling
    ]
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    pairs = np.sort((text_idx << 32 | canonical_idx[words.spelling])[is_word])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    term_arrays = [words.plain, *words.stems()]
    term_idx = (pairs & 0xFFFFFFFF)[:, None] + len(words.plain) * np.arange(
        len(term_arrays)
    )
    offsets = len(term_arrays) * np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(term_arrays).take(term_idx.ravel())
    )


def extract_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using the lexicon variant given for that text.

    A null or blank text counts as one empty word, so all its rates are 0.
    """
    words = _Words.of(texts)
    offsets = sizes_to_offsets(words.counts)[:-1]
    text_idx = np.repeat(np.arange(len(texts)), words.counts)

    def per_word(spelling_values: pa.Array) -> np.ndarray:
        return spelling_values.to_numpy(zero_copy_only=False).take(words.spelling)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets, dtype=np.float64) / words.counts

    def max_per_text(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, offsets)

    def get_weights(terms: pa.Array) -> np.ndarray:
        lexicon_idx = per_word(pc.index_in(terms, lexicon.terms).fill_null(-1))
        matched = np.flatnonzero(lexicon_idx >= 0)
        weights = np.zeros(len(lexicon_idx))
        weights[matched] = lexicon.weights[
            lexicon_idx[matched], variants[text_idx[matched]]
        ]
        return weights

    is_insult = per_word(pc.is_in(words.plain, pa.array(lexicon.insults, "string")))
    is_second_person = per_word(pc.is_in(words.plain, pa.array(SECOND_PERSON_PRONOUNS)))
    word_weight = get_weights(words.plain)
    stem_weight = reduce(np.maximum, map(get_weights, words.stems()))
    is_strong = word_weight >= STRONG_WEIGHT
    word_lengths = pc.utf8_length(words.bare)
    is_all_caps = pc.and_(pc.utf8_is_upper(words.bare), pc.greater(word_lengths, 1))
    # The fourth power downweights spurious terms; the padding dampens a single match in a short text.
    offence = np.square(np.square(np.maximum(word_weight, stem_weight))).clip(
        min=is_insult
    )
    columns = {
        "offence_density": mean_per_text(offence)
        * words.counts
        / (words.counts + _PADDING_WORDS),
        "insult_density": mean_per_text(is_insult),
        "word_density": mean_per_text(word_weight),
        "strong_word_density": mean_per_text(is_strong),
        "strongest_word": max_per_text(word_weight),
        "stem_density": mean_per_text(stem_weight),
        "strongest_stem": max_per_text(stem_weight),
        "second_person_density": mean_per_text(is_second_person),
        "second_person_proximity": _second_person_proximity(
            is_insult | is_strong, is_second_person, text_idx
        ),
        "capitals_rate": mean_per_text(per_word(is_all_caps)),
        "punctuation_rate": mean_per_text(
            per_word(pc.subtract(pc.utf8_length(words.written), word_lengths))
        ),
        "exclamation_rate": mean_per_text(
            per_word(pc.count_substring(words.written, "!"))
        ),
        "obfuscation_rate": mean_per_text(per_word(words.disguised)),
        "words": words.counts,
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _second_person_proximity(
    is_offensive: np.ndarray, is_pronoun: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum distance from an offensive word to a second-person pronoun.

    Distance is measured in words. The result is 0 for texts with no such pair.
    """
    positions = np.flatnonzero(is_offensive | is_pronoun)
    left, right = positions[:-1], positions[1:]
    is_pair = (text_idx[left] == text_idx[right]) & (
        is_pronoun[left] != is_pronoun[right]
    )
    proximity = np.zeros(text_idx[-1] + 1)
    np.maximum.at(proximity, text_idx[left[is_pair]], 1 / (right - left)[is_pair])
    return proximity
