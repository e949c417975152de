"""Byte-pair encode a batch of words in a single traversal of their trie.

Dropping the last token from a string's encoding gives the encoding of the remaining prefix. The
encoding of every prefix is therefore determined by its last token: the unique token that is a suffix
of the prefix and that BPE would not merge with the preceding token. A depth-first traversal computes
it once per trie node, and all words in that node's subtree reuse the result.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

_NO_MERGE_RANK = 1 << 62


class PrefixEncoder:
    """Encodes words, given as symbol strings, with the same result as applying the merges in rank order.

    ``id_to_symbols`` maps each token id to its symbols, and ``merges`` lists the (left, right, merged)
    ids in rank order. Every symbol must be a token, and every other token must come from exactly one merge.
    """

    def __init__(
        self, id_to_symbols: Mapping[int, str], merges: Sequence[tuple[int, int, int]]
    ):
        self._n_ids = max(id_to_symbols) + 1
        self._ranks = {
            left * self._n_ids + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = [(-1, token, token) for token in range(self._n_ids)]
        defined = {
            token for token, symbols in id_to_symbols.items() if len(symbols) == 1
        }
        reachable = set(defined)
        for rank, (left, right, token) in enumerate(merges):
            if token in defined or not defined.issuperset((left, right)):
                raise ValueError(
                    f"merge {rank} repeats a token, or uses one that no earlier merge makes"
                )
            defined.add(token)
            self._origins[token] = (rank, left, right)
            if reachable.issuperset((left, right)) and self._stay_apart(
                left, right, until=rank
            ):
                reachable.add(token)
        self._tokens = {id_to_symbols[token]: token for token in reachable}
        self._lengths = [
            len(id_to_symbols.get(token, "")) for token in range(self._n_ids)
        ]
        self._beginnings = {
            symbols[:n] for symbols in self._tokens for n in range(1, len(symbols) + 1)
        }

    def _stay_apart(self, left: int, right: int, until: int = _NO_MERGE_RANK) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two adjacent tokens.

        The merges that built the tokens are undone in reverse rank order. Each pair this exposes at
        the boundary must rank too late to take precedence over the merge that was just undone.
        """
        while self._ranks.get(left * self._n_ids + right, _NO_MERGE_RANK) >= until:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                until, left = left_rank, left_suffix
            elif right_rank >= 0:
                until, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _state_after(self, suffix: str, state_cache: dict) -> tuple:
        """Return the state: (longest suffix that is a token prefix, tokens that end it, cached transitions)."""
        while suffix and suffix not in self._beginnings:
            suffix = suffix[1:]
        if suffix not in state_cache:
            candidates = (suffix[start:] for start in range(len(suffix)))
            state_cache[suffix] = (
                suffix,
                [
                    (len(symbols), self._tokens[symbols])
                    for symbols in candidates
                    if symbols in self._tokens
                ],
                {},
            )
        return state_cache[suffix]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct non-empty word with its token ids, keeping one trie branch in memory at a time."""
        words_by_first_symbol: dict[str, list[str]] = {}
        for word in words:
            words_by_first_symbol.setdefault(word[0], []).append(word)
        state_cache: dict[str, tuple] = {}
        pair_cache: dict[int, bool] = {}
        for branch_words in words_by_first_symbol.values():
            yield from self._walk(
                _build_trie(branch_words),
                max(map(len, branch_words)),
                state_cache,
                pair_cache,
            )

    def _walk(
        self, root: dict, max_depth: int, state_cache: dict, pair_cache: dict
    ) -> Iterator[tuple[str, list[int]]]:
        n_ids, lengths = self._n_ids, self._lengths
        last_tokens = [0] * (max_depth + 1)
        initial_state = self._state_after("", state_cache)
        stack = [(edge, 0, initial_state) for edge in root.values()]
        while stack:
            (label, children, word), depth, state = stack.pop()
            for symbol in label:
                depth += 1
                suffix, _, transitions = state
                state = transitions.get(symbol) or transitions.setdefault(
                    symbol, self._state_after(suffix + symbol, state_cache)
                )
                for length, token in state[1]:
                    if length == depth:
                        break
                    pair_key = last_tokens[depth - length] * n_ids + token
                    is_valid_pair = pair_cache.get(pair_key)
                    if is_valid_pair is None:
                        is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                            *divmod(pair_key, n_ids)
                        )
                    if is_valid_pair:
                        break
                last_tokens[depth] = token
            if children:
                stack += [(edge, depth, state) for edge in children.values()]
            if word:
                tokens = []
                while depth:
                    tokens.append(last_tokens[depth])
                    depth -= lengths[last_tokens[depth]]
                tokens.reverse()
                yield word, tokens


def _build_trie(words: Iterable[str]) -> dict:
    """Build a radix trie in which each node maps a symbol to [edge label, child node, word ending there]."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while edge := node.get(word[depth]):
            label = edge[0]
            prefix_len = len(label)
            if prefix_len > 1 and not word.startswith(label, depth):
                prefix_len = 1
                while (
                    word[depth + prefix_len : depth + prefix_len + 1]
                    == label[prefix_len]
                ):
                    prefix_len += 1
                edge[:] = (
                    label[:prefix_len],
                    {label[prefix_len]: [label[prefix_len:], edge[1], edge[2]]},
                    None,
                )
            node, depth = edge[1], depth + prefix_len
            if depth == len(word):
                edge[2] = word
                break
        else:
            node[word[depth]] = [word[depth:], {}, word]
    return root
