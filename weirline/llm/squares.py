"""Find maximal repetitions (runs) using a suffix automaton with a link-cut tree over its suffix links.

Each state's colour is the end position of the latest occurrence of its strings. Appending a symbol recolours
one path to the root. This is a link-cut access, and the preferred paths it crosses are exactly the segments
that share a previous colour. If a segment's longest string has ``length`` symbols and last ended ``distance``
positions ago, the longest suffix with period ``distance`` has ``length + distance`` symbols, so
``distance <= length`` indicates a square. A shorter period would imply a more recent occurrence, so none exists.

Each run is detected at its first square and extended by one symbol per append until it ends. A sequence of
``n`` symbols takes ``O(n log n)`` time, regardless of its periodicity.
"""

from collections.abc import Hashable, Iterable

_NONE, _ROOT = 0, 1


class SuffixAutomaton:
    """Online suffix automaton for up to ``capacity`` symbols, with states stored in parallel lists.

    Each preferred path is a splay tree ordered by depth. The root of a splay tree stores the path's
    colour, and its ``parent`` is the path-parent pointer.
    """

    def __init__(self, capacity: int):
        self.moves: list[dict[Hashable, int]] = [{}, {}]
        self.length, self.link, self.colour = (
            [0] * (2 * capacity + 2) for _ in range(3)
        )
        self.parent, self.left, self.right = (
            [_NONE] * (2 * capacity + 2) for _ in range(3)
        )
        self.last = _ROOT

    def append(self, symbol: Hashable) -> list[tuple[int, int]]:
        """Append a symbol and return (longest string length, previous end position) per recoloured segment."""
        transitions = self.moves
        length = self.length
        link = self.link
        state, suffix = len(transitions), self.last
        transitions.append({})
        self.last, length[state] = state, length[suffix] + 1
        while suffix and symbol not in transitions[suffix]:
            transitions[suffix][symbol] = state
            suffix = link[suffix]
        target = transitions[suffix][symbol] if suffix else _ROOT
        if suffix and length[target] > length[suffix] + 1:
            original = target
            target = self._clone(target, length[suffix] + 1)
            while suffix and transitions[suffix][symbol] == original:
                transitions[suffix][symbol] = target
                suffix = link[suffix]
        link[state] = self.parent[state] = target
        return self._access(state)

    def _clone(self, state: int, length: int) -> int:
        """Move a state's shorter strings to a clone, inserted just above it on its path to share its colour."""
        clone = len(self.moves)
        self.moves.append(self.moves[state].copy())
        self.length[clone] = length
        self.link[clone], self.link[state] = self.link[state], clone
        self._splay(state)
        left_child = self.left[state]
        self.left[clone], self.parent[left_child] = left_child, clone
        self.left[state], self.parent[clone] = clone, state
        return clone

    def _access(self, leaf: int) -> list[tuple[int, int]]:
        parent = self.parent
        right = self.right
        colour = self.colour
        segments, child, state = [], leaf, parent[leaf]
        while state:
            self._splay(state)
            segments.append((self.length[state], colour[state]))
            # The old path below this state becomes a separate preferred path and keeps its colour.
            colour[right[state]] = colour[state]
            right[state] = child
            child, state = state, parent[state]
        colour[child] = self.length[leaf]
        return segments

    def _splay(self, state: int) -> None:
        parent = self.parent
        left = self.left
        right = self.right
        ancestor = state
        while (
            left[parent_state := parent[state]] == state or right[parent_state] == state
        ):
            ancestor = parent[parent_state]
            if left[ancestor] == parent_state or right[ancestor] == parent_state:
                self._rotate(
                    parent_state
                    if (left[ancestor] == parent_state) == (left[parent_state] == state)
                    else state
                )
            else:
                ancestor = parent_state
            self._rotate(state)
        self.colour[state] = self.colour[ancestor]

    def _rotate(self, state: int) -> None:
        parent = self.parent
        left = self.left
        right = self.right
        parent_state = parent[state]
        grandparent = parent[parent_state]
        same_side, opposite_side = (
            (left, right) if left[parent_state] == state else (right, left)
        )
        same_side[parent_state] = inner_child = opposite_side[state]
        opposite_side[state] = parent_state
        if left[grandparent] == parent_state:
            left[grandparent] = state
        elif right[grandparent] == parent_state:
            right[grandparent] = state
        parent[inner_child], parent[parent_state], parent[state] = (
            parent_state,
            state,
            grandparent,
        )


def find_runs(
    symbols: Iterable[Hashable], min_length: int = 2
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for runs of at least ``min_length`` symbols, sorted by start and period."""
    symbols = list(symbols)
    append = SuffixAutomaton(len(symbols)).append
    run_lengths = {}
    for end, symbol in enumerate(symbols, start=1):
        for length, previous_end in append(symbol):
            period = end - previous_end
            if period <= length and length + period >= min_length:
                run_lengths[previous_end - length, period] = length + period
    return [
        (start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    ]
