"""A word-level generalized suffix automaton that tracks the first document containing each substring."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state, with 0 as the initial state.

    Each state represents substrings with the same end positions. `moves` holds its transitions,
    `links` its suffix link, `lengths` the length of its longest substring, and `first_ids` the
    smallest id of a document containing its substrings.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_ids: list[int]


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
    """Build an automaton from (doc_id, text) pairs, in time and space linear in the number of words."""
    transitions, links, lengths, first_ids = automaton = SuffixAutomaton(
        [{}], [-1], [0], [0]
    )

    def add_state(
        state_transitions: dict[bytes, int], link: int, length: int, first_id: int
    ) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        first_ids.append(first_id)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            transitions[target].copy(),
            links[target],
            lengths[state] + 1,
            first_ids[target],
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    # Insert in doc_id order, so the passage that creates a state is also the first to contain its substrings.
    for doc_id, text in sorted(passages):
        last = 0
        for word in text.split():
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return automaton


def matching_statistics(
    automaton: SuffixAutomaton, words: Iterable[bytes], doc_id: int
) -> Iterator[int]:
    """Yield the length of the longest match ending at each word, considering only documents with a smaller id."""
    transitions, links, lengths, first_ids = automaton
    state = match_length = 0
    for word in words:
        while True:
            target = transitions[state].get(word)
            if target and first_ids[target] < doc_id:
                state, match_length = target, match_length + 1
                break
            if not state:
                break
            state = links[state]
            match_length = lengths[state]
        yield match_length
