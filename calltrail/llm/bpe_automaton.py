"""Byte-pair merges compiled into a deterministic automaton that tokenises a word in one pass.

The automaton's state after a prefix is that prefix's last token. There is one state for each base
symbol, and each merge (left, right), processed in priority order, adds:

- a new state for the merged token, labelled with its bytes;
- an arc from `left` on `right` to that state;
- a default arc from the new state to `right`. A prefix that ends with the merged token ended
  with `right` before this merge, so the new state inherits the existing arcs of `right`.

States are numbered in creation order, so a state inherits only arcs to lower-numbered targets.
Tokenising a word needs only table lookups, with no priority queue, and runs in linear time.
"""

from collections.abc import Iterable, Mapping, Sequence


class BpeAutomaton:
    """A BPE automaton where `tokens[s]` is the token of state `s` and `labels[s]` is its bytes."""

    def __init__(self, symbols: Mapping[str, bytes], merges: Iterable[Sequence[str]]):
        self.tokens = list(symbols)
        self.labels = list(symbols.values())
        self._start = {symbol: state for state, symbol in enumerate(symbols)}
        self._widths = [1] * len(symbols)
        self._arcs: list[dict[int, int]] = [{} for _ in symbols]
        self._defaults = [-1] * len(symbols)
        states = dict(self._start)
        for left, right in merges:
            if left not in states or right not in states or left + right in states:
                raise ValueError(
                    f"A merge must make a new token of older ones: {left!r} {right!r}"
                )
            states[left + right] = self._add_gadget(states[left], states[right])

    def _add_gadget(self, left: int, right: int) -> int:
        merged = self._arcs[left][right] = len(self.tokens)
        for table in (self.tokens, self.labels, self._widths):
            table.append(table[left] + table[right])
        self._arcs.append({})
        self._defaults.append(right)
        return merged

    def run(self, word: str) -> list[int]:
        """Tokenise a word of base symbols and return the state of each token."""
        arcs = self._arcs
        defaults = self._defaults
        widths = self._widths
        prefix_states: list[int] = []
        for end, token in enumerate(map(self._start.__getitem__, word)):
            # Merge the current token leftwards until the preceding state has no matching arc.
            while widths[token] <= end:
                state = prefix_states[end - widths[token]]
                target = arcs[state].get(token)
                while (fallback := defaults[state]) >= 0:
                    if (inherited := arcs[fallback].get(token, state)) < state:
                        target = inherited
                    state = fallback
                if target is None:
                    break
                token = target
            prefix_states.append(token)

        path, end = [], len(word)
        while end:
            path.append(prefix_states[end - 1])
            end -= widths[path[-1]]
        return path[::-1]
