"""Find squares (tandem repeats) with a suffix automaton that tracks each state's last occurrence.

Appending a word updates the last end position of every state on its suffix-link path. That path
splits into segments by colour, meaning the previous end position, and a link-cut tree (Sleator and
Tarjan, 1983) recolours it in amortized logarithmic time. A segment's longest state is the longest
common suffix at the two end positions. If their distance is at most its length, a square ends here.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

# The state for the empty sequence. It is on no path, so the splay trees use it as the null node.
ROOT = 0


def find_primitive_squares(words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(end, period, length)`` for every square whose half is not itself a repetition.

    ``end`` is the square's exclusive end index; the ``length`` words before it share its period.

    For i up to the number of words, state i represents the first i words after a unique sentinel.
    It is therefore a leaf of the suffix-link tree with end position i and a single transition, so
    neither needs to be stored.
    """
    n_states = len(words) + 1
    max_len = list(range(n_states))
    suffix_link = [ROOT] * n_states
    transitions = {ROOT: {}}
    forest = ColouredPathForest(2 * n_states)

    for end, word in enumerate(words, start=1):
        state = suffix_link[end - 1]
        while (target := transitions[state].setdefault(word, end)) == end and state:
            state = suffix_link[state]
        if target == end:
            continue

        parent = target
        if target < n_states or max_len[target] > max_len[state] + 1:
            parent = len(suffix_link)
            max_len.append(max_len[state] + 1)
            suffix_link.append(suffix_link[target])
            if target < n_states:
                transitions[parent] = {words[target]: target + 1}
                forest.add(parent, under=suffix_link[target], colour=target)
            else:
                transitions[parent] = transitions[target].copy()
                forest.insert(parent, above=target)
            suffix_link[target] = parent
            while transitions[state][word] == target:
                transitions[state][word] = parent
                state = suffix_link[state]
        suffix_link[end] = parent

        for deepest_state, previous_end in forest.recolour(parent, end):
            period = end - previous_end
            if period <= max_len[deepest_state]:
                yield end, period, max_len[deepest_state] + period


class ColouredPathForest:
    """A growing link-cut forest, decomposed into preferred paths that each have one colour.

    Each path is a splay tree ordered by depth, shallowest on the left. The splay root stores the
    path's colour and its path-parent pointer.
    """

    def __init__(self, size: int) -> None:
        self._left, self._right, self._up, self._colour = (
            [ROOT] * size for _ in range(4)
        )

    def add(self, node: int, under: int, colour: int) -> None:
        self._up[node], self._colour[node] = under, colour

    def insert(self, node: int, above: int) -> None:
        """Insert ``node`` between ``above`` and its parent, on the same path as ``above``."""
        left, parents = self._left, self._up
        self._splay(above)
        left[node], left[above] = left[above], node
        parents[left[node]], parents[node] = node, above

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Assign ``colour`` to ``node`` and all of its ancestors.

        Returns the deepest node and previous colour of each segment, in bottom-up order.
        """
        left = self._left
        right = self._right
        parents = self._up
        colours = self._colour
        segments, child, previous_colour = [], ROOT, None
        while node:
            if left[parents[node]] == node or right[parents[node]] == node:
                self._splay(node)
            if colours[node] != previous_colour:
                previous_colour = colours[node]
                segments.append((node, previous_colour))
            colours[right[node]] = previous_colour
            right[node], child, node = child, node, parents[node]
        colours[child] = colour
        if len(segments) > 1:
            self._splay(segments[0][0])
        return segments

    def _splay(self, node: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        ancestor = node
        while left[parent := parents[node]] == node or right[parent] == node:
            ancestor = parents[parent]
            if left[ancestor] == parent or right[ancestor] == parent:
                is_zig_zig = (left[ancestor] == parent) == (left[parent] == node)
                self._rotate(parent if is_zig_zig else node)
            else:
                ancestor = parent
            self._rotate(node)
        self._colour[node] = self._colour[ancestor]

    def _rotate(self, node: int) -> None:
        """Rotate ``node`` above its parent in the splay tree."""
        left = self._left
        right = self._right
        parents = self._up
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        same_side[parent] = inner_child = opposite_side[node]
        opposite_side[node] = parents[inner_child] = parent
        parents[parent], parents[node] = node, grandparent
