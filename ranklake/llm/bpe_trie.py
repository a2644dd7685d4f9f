"""Batch byte-pair encoding of words in a single trie traversal.

Removing the last token from a word's encoding leaves the encoding of the preceding bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). It is therefore enough to know the last token
of each prefix: the unique token that ends there and can follow the last token of the preceding bytes.
A depth-first traversal keeps these states for its current path, so a shared prefix is encoded only once.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

_MAX_CACHED_TRANSITIONS = 2**17


class _TrieNode:
    """A node of a compressed (radix) trie. Nodes exist only where words branch or end."""

    __slots__ = ("prefix", "children", "is_word")

    def __init__(self, prefix: bytes) -> None:
        self.prefix = prefix
        self.children: dict[int, _TrieNode] = {}
        self.is_word = False

    def insert(self, word: bytes) -> None:
        node, depth = self, 0
        while depth < len(word):
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = _TrieNode(word)
            elif not word.startswith(child.prefix):
                old_child, split_depth = child, depth + 1
                while (
                    split_depth < len(word)
                    and word[split_depth] == old_child.prefix[split_depth]
                ):
                    split_depth += 1
                child = node.children[word[depth]] = _TrieNode(word[:split_depth])
                child.children[old_child.prefix[split_depth]] = old_child
            node, depth = child, len(child.prefix)
        node.is_word = True


class TrieEncoder:
    """BPE encoder for rank-ordered `merges`. `vocabulary` maps every single byte and merged token to its id."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self._tokens = {bytes([byte]): vocabulary[bytes([byte])] for byte in range(256)}
        self._origins = {token: (-1, token, token) for token in self._tokens.values()}
        self._ranks: dict[tuple[int, int], int] = {}
        known_tokens = set(self._tokens)
        for rank, (left_bytes, right_bytes) in enumerate(merges):
            if not known_tokens >= {left_bytes, right_bytes}:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            known_tokens.add(left_bytes + right_bytes)
            left = vocabulary[left_bytes]
            right = vocabulary[right_bytes]
            # Skip merges that are unreachable because earlier merges always break up their pair.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._tokens[left_bytes + right_bytes] = merged = vocabulary[
                    left_bytes + right_bytes
                ]
                self._origins[merged] = (rank, left, right)
                self._ranks[left, right] = rank
        self._token_starts = {
            token[:length]
            for token in self._tokens
            for length in range(1, len(token) + 1)
        }
        self._may_follow = lru_cache(_MAX_CACHED_TRANSITIONS)(self._stay_apart)
        self._step = lru_cache(_MAX_CACHED_TRANSITIONS)(self._extend_tail)

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each distinct word with its token ids."""
        root = _TrieNode(b"")
        for word in words:
            root.insert(word)
        # One entry per depth: the last token, its start depth, and the longest suffix that is a token prefix.
        path = [(None, 0, b"")]
        stack = [(root, 0)]
        while stack:
            node, parent_depth = stack.pop()
            del path[parent_depth + 1 :]
            self._propagate(path, node.prefix[parent_depth:])
            if node.is_word:
                yield node.prefix, _backtrack_ids(path)
            stack += [(child, len(node.prefix)) for child in node.children.values()]

    def _propagate(
        self, path: list[tuple[int | None, int, bytes]], edge_label: bytes
    ) -> None:
        suffix = path[-1][2]
        for depth, byte in enumerate(edge_label, len(path)):
            suffix, candidates = self._step(suffix, byte)
            for token, length in candidates:
                if length == depth or self._may_follow(path[depth - length][0], token):
                    path.append((token, depth - length, suffix))
                    break

    def _extend_tail(
        self, suffix: bytes, byte: int
    ) -> tuple[bytes, list[tuple[int, int]]]:
        """Append `byte` and return the longest suffix that is a token prefix, plus the tokens ending at that byte."""
        suffix += bytes([byte])
        while suffix not in self._token_starts:
            suffix = suffix[1:]
        candidates = (suffix[start:] for start in range(len(suffix)))
        return suffix, [
            (self._tokens[candidate], len(candidate))
            for candidate in candidates
            if candidate in self._tokens
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same pair.

        Undoes their merges, latest first. At no step may the two tokens at the boundary have a merge that
        precedes the one just undone. Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


def _backtrack_ids(path: list[tuple[int | None, int, bytes]]) -> list[int]:
    ids, depth = [], len(path) - 1
    while depth:
        token, depth, _ = path[depth]
        ids.append(token)
    return ids[::-1]
