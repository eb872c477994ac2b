"""Byte-pair encoding (BPE) of a single word by dynamic programming over its prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text returns the same two tokens. Each prefix of a word therefore
has a unique last token: the suffix that is compatible with the last token of the text before it.
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial

import ahocorasick

PAIR_CACHE_SIZE = 1 << 17

# Code point offset that turns a word's last character into a distinct end-of-word symbol.
_WORD_END = 0x10000


class PrefixEncoder:
    """BPE encoder for words in a byte-level alphabet (one character per byte)."""

    def __init__(
        self, vocab: Mapping[str, int], merges: Sequence[Sequence[str]], end_suffix: str
    ):
        self._end_shift = _WORD_END if end_suffix else 0
        pair_ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        id_to_token = {
            token_id: token for token, token_id in vocab.items() if len(token) == 1
        }
        if end_suffix:
            id_to_token |= {
                vocab[char + end_suffix]: self._ended(char)
                for char in id_to_token.values()
            }
        # Maps each token id to the merge that produces it: (rank, left id, right id).
        origins = dict.fromkeys(id_to_token, (-1, None, None))
        is_valid_pair = partial(_is_valid_token_pair, pair_ranks, origins)

        for rank, (a, b) in enumerate(merges):
            left, right, token_id = vocab[a], vocab[b], vocab[a + b]
            # Skip unreachable tokens, whose merge is always preempted by an earlier one.
            if (
                left in id_to_token
                and right in id_to_token
                and is_valid_pair(left, right, rank)
            ):
                id_to_token[token_id] = id_to_token[left] + id_to_token[right]
                origins[token_id] = (rank, left, right)

        # For each prefix of a word, the automaton yields the tokens that are suffixes of it.
        self._suffixes = ahocorasick.Automaton()
        for token_id, token_text in id_to_token.items():
            self._suffixes.add_word(token_text, (token_id, len(token_text)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(is_valid_pair)

    def encode(self, word: str) -> list[int]:
        last_token = [None] * len(word)
        previous_end = [None] * len(word)
        for end, (token_id, length) in self._suffixes.iter(self._ended(word)):
            if last_token[end] is None and (
                length > end or self._compatible(last_token[end - length], token_id)
            ):
                last_token[end], previous_end[end] = token_id, end - length

        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end = previous_end[end]
        return ids[::-1]

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)


def _is_valid_token_pair(
    pair_ranks: Mapping,
    origins: Mapping,
    left: int,
    right: int,
    until_rank: float = math.inf,
) -> bool:
    """Return True if no merge with a rank below ``until_rank`` crosses the token boundary.

    Undoes both tokens' merges in reverse order. At each step, the pair at the boundary must not
    take priority over the merge that was applied next. Ties go to the leftmost merge.
    """
    while pair_ranks.get((left, right), math.inf) >= until_rank:
        left_rank, _, left_tail = origins[left]
        right_rank, right_head, _ = origins[right]
        if left_rank > right_rank:
            left, until_rank = left_tail, left_rank
        elif right_rank >= 0:
            right, until_rank = right_head, right_rank + 1
        else:
            return True
    return False
