"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The transducer composes two state machines. The pretokenizer finds word boundaries; its state is the
character class of the current word and a few buffered bytes it cannot classify yet. The BPE stage
tracks the suffix of the current word whose merges could still change with later bytes. Each
transition is annotated with the number of tokens it finalizes.

The full transition table would be too large, so transitions are compiled lazily on first use.
"""

from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix

import numpy as np

from crewledger.llm.vocabulary import CONTRACTIONS, CharClass, Vocabulary, kind_of

START_STATE = 0
# This byte never occurs in UTF-8. It terminates a text and resets the transducer to START_STATE.
END_OF_TEXT = b"\xff"

_CONTRACTIONS = [suffix.encode() for suffix in CONTRACTIONS]
# Sentinels that the pretokenizer passes to the BPE stage alongside word bytes.
_WORD_END, _SPECIAL_TOKEN = object(), object()

# A table entry packs a state and byte (31 bits), the next state (23) and the token count (9).
_STATE_BITS, _COUNT_BITS = 23, 9
_TABLE_BITS = 23
_MAX_STATES = 1 << 20

_PretokenizerState = tuple[CharClass | None, bytes]


class Transducer:
    """Token-counting transducer for one vocabulary, caching transitions in a fixed-size hash table."""

    def __init__(self, vocabulary: Vocabulary, max_states: int = _MAX_STATES):
        self._vocabulary = vocabulary
        self._max_states = max_states
        self._openings = {
            piece[:end] for piece in vocabulary.pieces for end in range(len(piece))
        }
        self._find_words = lru_cache(1 << 16)(self._find_words)
        self._token_ends = lru_cache(1 << 16)(self._token_ends)
        self._forget()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from ``states`` and return the final states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            transition_keys = states << 8 | column
            entries = self._table.take(_hash_slots(transition_keys))
            if len(cache_misses := np.flatnonzero(entries >> 32 != transition_keys)):
                new_keys, inverse = np.unique(
                    transition_keys[cache_misses], return_inverse=True
                )
                compiled = np.fromiter(map(self._compile, new_keys.tolist()), np.int64)
                self._table[_hash_slots(new_keys)] = compiled
                entries[cache_misses] = compiled[inverse]
            token_counts += entries & ((1 << _COUNT_BITS) - 1)
            states = (entries >> _COUNT_BITS) & ((1 << _STATE_BITS) - 1)
        return states, token_counts

    def make_room(self, state_id: int) -> int:
        """Reset the table if it exceeds ``max_states``. Return the given state's current id."""
        if len(self._states) <= self._max_states:
            return state_id
        state = self._states[state_id]
        self._forget()
        return self._number(state)

    def _forget(self) -> None:
        self._table = np.full(1 << _TABLE_BITS, -1, np.int64)
        self._states = [((None, b""), b"")]
        self._numbers = {self._states[START_STATE]: START_STATE}

    def _number(self, state: tuple[_PretokenizerState, bytes]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, transition_key: int) -> int:
        pretokenizer_state, suffix = self._states[transition_key >> 8]
        pretokenizer_state, outputs = self._find_words(
            pretokenizer_state, transition_key & 0xFF
        )
        num_tokens = 0
        for output in outputs:
            if output is _SPECIAL_TOKEN:
                num_tokens += 1
            elif output is _WORD_END:
                num_tokens = num_tokens + len(self._token_ends(suffix))
                suffix = b""
            elif finalized_ends := self._certain_ends(suffix := suffix + output):
                num_tokens = num_tokens + len(finalized_ends)
                suffix = suffix[finalized_ends[-1] :]
        return (
            transition_key << 32
            | self._number((pretokenizer_state, suffix)) << _COUNT_BITS
            | num_tokens
        )

    def _token_ends(self, word: bytes) -> tuple[int, ...]:
        pieces = self._vocabulary.pieces
        return tuple(
            accumulate([len(pieces[token]) for token in self._vocabulary.merge(word)])
        )

    def _certain_ends(self, suffix: bytes) -> tuple[int, ...]:
        """Return the end offsets of the leading tokens in ``suffix`` that no later bytes can change.

        A token extending past ``suffix`` must start where the remaining bytes are a prefix of some
        vocabulary piece. No merge crosses that offset, so the bytes before it encode independently.
        """
        starts = [i for i in range(len(suffix) + 1) if suffix[i:] in self._openings]
        return (
            commonprefix([self._token_ends(suffix[:i]) for i in starts])
            if starts[0]
            else ()
        )

    def _find_words(
        self, state: _PretokenizerState, byte: int
    ) -> tuple[_PretokenizerState, list]:
        """Advance the pretokenizer one byte. Return its next state and emitted bytes and sentinels."""
        word_class, buffer = state[0], state[1] + bytes([byte])
        outputs = []
        while symbol := self._next_symbol(buffer):
            consumed, char_class = symbol
            if char_class is not word_class or word_class is None:
                outputs.append(_WORD_END)
                word_class = None
            if char_class is None:
                outputs += [_SPECIAL_TOKEN] * (consumed != END_OF_TEXT)
                buffer = buffer[len(consumed) :]
                continue
            if char_class is CharClass.SPACE:
                if not (lookahead := self._next_symbol(buffer[len(consumed) :])):
                    break
                if lookahead[1] not in (None, CharClass.SPACE):
                    # A run's last whitespace character joins the next word only if it is a space.
                    outputs.append(_WORD_END)
                    char_class = lookahead[1] if consumed == b" " else None
            elif word_class is None:
                if contraction := next(filter(buffer.startswith, _CONTRACTIONS), None):
                    consumed, char_class = contraction, None
                elif any(
                    contraction.startswith(buffer) for contraction in _CONTRACTIONS
                ):
                    break
            outputs.append(consumed)
            word_class, buffer = char_class, buffer[len(consumed) :]
        return (word_class, buffer), outputs

    def _next_symbol(self, buffer: bytes) -> tuple[bytes, CharClass | None] | None:
        """Return the first symbol in ``buffer`` and its class, or None if more bytes are needed.

        A symbol is a character, a special token or ``END_OF_TEXT``. The last two have class None.
        """
        if not buffer:
            return None
        for special in (*self._vocabulary.specials, END_OF_TEXT):
            if buffer.startswith(special):
                return special, None
            if special.startswith(buffer):
                return None
        length = 1 + (buffer[0] >= 0xC0) + (buffer[0] >= 0xE0) + (buffer[0] >= 0xF0)
        if len(buffer) < length:
            return None
        # Decode leniently: a chunk entered in a predicted state may start mid-character.
        return buffer[:length], kind_of(buffer[:length].decode(errors="replace")[0])


def _hash_slots(transition_keys: np.ndarray) -> np.ndarray:
    """Map keys to slots with Fibonacci hashing. Transitions evicted by a collision are recompiled."""
    hashes = transition_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> (64 - _TABLE_BITS)).view(np.int64)
