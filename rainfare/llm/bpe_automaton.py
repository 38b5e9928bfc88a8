"""Compile BPE merges into an automaton that accepts the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with
a self-loop for every base token, and applies one gadget per merge ``left + right -> merged``:

- The target state of ``left`` is replaced by a copy without the outgoing arc ``right``.
- Every state with an outgoing arc ``left`` gains an arc ``merged`` to the target of ``right``.

All arcs with the same label share a target state, so transitions are stored as one target per
token and one bit per (state, token) pair. Exactly one path matches a given word, and its labels
are the word's tokens.
"""

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from rainfare.llm.arrays import lengths_to_offsets

# Longer words are too rare to benefit from vectorization.
_MAX_VECTORIZED_LENGTH = 128


class Transitions(NamedTuple):
    """The automaton's transition table. State 0 is the start state, and all states accept."""

    target: np.ndarray
    """Per token: the target state of its arcs."""
    column: np.ndarray
    """Per token: its bit in a row of ``missing``. Tokens with the same source states share one."""
    missing: np.ndarray
    """Per state: a bitmap of its missing outgoing arcs."""

    def lacks(self, state, token):
        """Return 1 if ``state`` has no outgoing arc ``token``, else 0. Takes scalars or arrays."""
        column = self.column[token]
        return self.missing[state, column >> 3] >> (column & 7) & 1


class LabelIndex(NamedTuple):
    """An Aho-Corasick table for finding the arc labels that end at each position of a word."""

    base: np.ndarray
    """Per node: the base offset of its child slots."""
    parent: np.ndarray
    """Per slot: the parent of the node stored in it."""
    child: np.ndarray
    fallback: np.ndarray
    """Per node: the failure link to the node of its longest proper suffix."""
    longest: np.ndarray
    """Per node: the longest token that ends there."""
    shorter: np.ndarray
    """Per token: the longest token that is a proper suffix of it."""
    length: np.ndarray
    """Per token: its length in symbols."""


def _build_transitions(
    base_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]], vocab_size: int
) -> Transitions:
    """Build the transition table. Gadget ``k`` creates state ``k`` and arc family ``k``.

    Arcs are not copied. A state inherits the missing arcs of the state it was cloned from, plus
    one family: the token its gadget removed and any later tokens that inherit that token's arcs.
    A merge that is always preempted by earlier merges has no path, so its token gets no arc.
    """
    target = dict.fromkeys(base_tokens, 0)
    family = dict.fromkeys(base_tokens, 0)
    parent_state, parent_family = [0], [0]

    def has_path(left: int, right: int) -> bool:
        if left not in target or right not in target:
            return False
        state, family_id = target[left], family[right]
        while state and family_id and state != family_id:
            if state > family_id:
                state = parent_state[state]
            else:
                family_id = parent_family[family_id]
        return not (state and family_id)

    for left, right, merged in merges:
        if not has_path(left, right):
            continue
        gadget = len(parent_state)
        parent_state.append(target[left])
        parent_family.append(family[right])
        target[merged] = target[right]
        target[left], family[right] = gadget, gadget
        family[merged] = family[left]

    # Assign columns so that each family and its subfamilies occupy a contiguous bit range.
    used_families = set(family.values())
    width = [int(family_id in used_families) for family_id in range(len(parent_state))]
    for family_id in range(len(width) - 1, 0, -1):
        width[parent_family[family_id]] += width[family_id]
    first_bit = [0] * len(width)
    next_bit = [int(0 in used_families)] * len(width)
    for family_id in range(1, len(width)):
        first_bit[family_id] = next_bit[parent_family[family_id]]
        next_bit[parent_family[family_id]] += width[family_id]
        next_bit[family_id] = first_bit[family_id] + (family_id in used_families)

    state_rows = {state: row for row, state in enumerate(sorted({0, *target.values()}))}
    missing = np.zeros((len(state_rows), width[0] // 8 + 1), np.uint8)
    children = defaultdict(list)
    for state in range(1, len(parent_state)):
        children[parent_state[state]].append(state)
    # Tokens without an arc use column -1: the reserved last bit, which is set for every state.
    stack = [(0, 1 << 8 * missing.shape[1] - 1)]
    while stack:
        state, bits = stack.pop()
        if state in state_rows:
            missing[state_rows[state]] = np.frombuffer(
                bits.to_bytes(missing.shape[1], "little"), "u1"
            )
        stack += [
            (child, bits | (1 << width[child]) - 1 << first_bit[child])
            for child in children[state]
        ]
    return Transitions(
        _table(
            {token: state_rows[state] for token, state in target.items()}, vocab_size
        ),
        _table(
            {token: first_bit[family_id] for token, family_id in family.items()},
            vocab_size,
        ),
        missing,
    )


def _build_label_index(
    token_symbols: Mapping[int, tuple[int, ...]], vocab_size: int
) -> LabelIndex:
    children, node_tokens = [{}], {}
    for token, symbols in token_symbols.items():
        node = 0
        for symbol in symbols:
            node = children[node].setdefault(symbol, len(children))
            if node == len(children):
                children.append({})
        node_tokens[node] = token

    alphabet_size = max(children[0]) + 1
    base, fallback, longest = ([0] * len(children) for _ in range(3))
    parent, child, shorter = {}, {}, {}
    queue, free_slot = deque([0]), alphabet_size
    while queue:
        node = queue.popleft()
        if children[node]:
            base[node] = free_slot - min(children[node])
            free_slot = base[node] + max(children[node]) + 1
        for symbol, child_node in children[node].items():
            parent[base[node] + symbol], child[base[node] + symbol] = node, child_node
            suffix = fallback[node]
            while symbol not in children[suffix]:
                suffix = fallback[suffix]
            fallback[child_node] = children[suffix][symbol] if node else 0
            longest[child_node] = node_tokens.get(
                child_node, longest[fallback[child_node]]
            )
            if child_node in node_tokens:
                shorter[node_tokens[child_node]] = longest[fallback[child_node]]
            queue.append(child_node)
    return LabelIndex(
        np.array(base, np.int32),
        _table(parent, free_slot + alphabet_size),
        _table(child, free_slot + alphabet_size),
        np.array(fallback, np.int32),
        np.array(longest, np.int32),
        _table(shorter, vocab_size),
        _table(
            {token: len(symbols) for token, symbols in token_symbols.items()},
            vocab_size,
        ),
    )


def _table(entries: Mapping[int, int], size: int) -> np.ndarray:
    table = np.full(size, -1, np.int32)
    table[list(entries)] = list(entries.values())
    return table


class TokenAutomaton:
    """A BPE encoder for words given as symbols: small integers that ``base_tokens`` maps to tokens.

    ``merges`` lists ``(left, right, merged)`` token triples in priority order.
    """

    def __init__(
        self, base_tokens: Mapping[int, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        token_symbols = {token: (symbol,) for symbol, token in base_tokens.items()}
        for left, right, merged in merges:
            if (
                merged in token_symbols
                or left not in token_symbols
                or right not in token_symbols
            ):
                raise ValueError(
                    f"token {merged} must be made once, and from earlier tokens"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        vocab_size = max(token_symbols) + 1
        self.arcs = _build_transitions(list(base_tokens.values()), merges, vocab_size)
        labels = {
            token: token_symbols[token]
            for token in np.flatnonzero(self.arcs.target >= 0)
        }
        self.labels = _build_label_index(labels, vocab_size)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``; return the tokens and per-word token offsets.

        Each prefix of a word matches exactly one path. Among the labels that end at that
        position, the path's last arc is the one that leaves the state reached before the label.
        The word's full path is then recovered by backtracking.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        last_arcs = np.zeros(len(symbols), np.int32)
        on_path = np.zeros(len(symbols), bool)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        self._walk_together(
            symbols, starts[~is_long], lengths[~is_long], last_arcs, on_path
        )
        for word in map(slice, starts[is_long], offsets[1:][is_long]):
            self._walk_alone(symbols[word], last_arcs[word], on_path[word])
        ends = np.flatnonzero(on_path)
        return last_arcs[ends], np.searchsorted(ends, offsets)

    def _walk_together(self, symbols, starts, lengths, last_arcs, on_path) -> None:
        arcs, labels = self.arcs, self.labels
        starts_by_length = starts[np.argsort(-lengths)]
        nodes = np.zeros(len(starts), np.int32)
        for step, num_finished in enumerate(
            lengths_to_offsets(np.bincount(lengths))[1:-1]
        ):
            positions = starts_by_length[: len(starts) - num_finished] + step
            nodes = nodes[: len(positions)]
            current_symbols = symbols[positions]
            slots = labels.base[nodes] + current_symbols
            unmatched = np.flatnonzero(labels.parent[slots] != nodes)
            while len(unmatched):
                nodes[unmatched] = suffixes = labels.fallback[nodes[unmatched]]
                slots[unmatched] = suffix_slots = (
                    labels.base[suffixes] + current_symbols[unmatched]
                )
                unmatched = unmatched[labels.parent[suffix_slots] != suffixes]
            nodes = labels.child[slots]
            tokens = labels.longest[nodes]
            while len(positions):
                last_arcs[positions] = tokens
                token_lengths = labels.length[tokens]
                states = arcs.target[last_arcs[positions - token_lengths]] * (
                    token_lengths <= step
                )
                rejected = np.flatnonzero(arcs.lacks(states, tokens))
                positions = positions[rejected]
                tokens = labels.shorter[tokens[rejected]]
        ends = starts + lengths - 1
        while (active := ends >= starts).any():
            starts, ends = starts[active], ends[active]
            on_path[ends] = True
            ends = ends - labels.length[last_arcs[ends]]

    def _walk_alone(self, symbols, last_arcs, on_path) -> None:
        arcs = Transitions(*map(memoryview, self.arcs))
        labels = LabelIndex(*map(memoryview, self.labels))
        node, states, tokens = 0, [0], []
        for symbol in symbols.tolist():
            while labels.parent[labels.base[node] + symbol] != node:
                node = labels.fallback[node]
            node = labels.child[labels.base[node] + symbol]
            token = labels.longest[node]
            while arcs.lacks(states[-labels.length[token]], token):
                token = labels.shorter[token]
            states.append(arcs.target[token])
            tokens.append(token)
        last_arcs[:] = tokens
        end = len(tokens) - 1
        while end >= 0:
            on_path[end] = True
            end -= labels.length[tokens[end]]
