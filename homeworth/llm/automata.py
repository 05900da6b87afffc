"""Find word pairs at edit distance 1 as the paths of ``acceptor ∘ one-edit transducer ∘ acceptor``.

The acceptor is minimal, so common suffixes share states and the composition visits each suffix once. It has multiple
initial states, and all words accepted from one initial state have the same length. Every state therefore has a height,
the number of letters remaining, and all states of the same height are processed as one batch.

The transducer copies letters from its upper (input) tape to its lower (output) tape, except for one edit at the first
mismatch. It either substitutes a greater letter or inserts a letter that differs from the next. This gives exactly one
path per unordered pair, since a deletion is an insertion with the tapes swapped.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from homeworth.llm.text import (
    counts_to_offsets,
    distinct,
    enumerate_groups,
    mark_run_starts,
)

# Left-padding value for right-aligned rows of letters.
BLANK = -1
# Sentinel transducer states. Any other state value is the letter that was just inserted.
_UNEDITED, _EDITED = -1, -2
_FINAL_STATE = 0
_LABEL_BITS = 21


@dataclass(frozen=True)
class Acceptor:
    """A minimal acyclic acceptor. State ``s`` has arcs ``first_arc[s]`` to ``first_arc[s + 1]``, sorted by letter.

    ``skipped`` is each arc's rank offset: the number of words reachable through its preceding siblings. Its sum along a
    path is the word's rank within its initial state, which identifies the word without reconstructing the string.
    """

    first_arc: np.ndarray
    heights: np.ndarray
    letters: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    arc_keys: np.ndarray

    @classmethod
    def minimal(
        cls, groups: np.ndarray, words: np.ndarray
    ) -> tuple[Acceptor, np.ndarray]:
        """Build the minimal acceptor for groups of words and return it with each word's initial state.

        States with identical outgoing arcs are merged, working backwards from the ends of the words (Revuz 1992).

        :param words: distinct rows of letters, right-aligned and sorted within their ``groups``.
        """
        differs = np.ones(words.shape, bool)
        differs[1:] = words[1:] != words[:-1]
        prefix_len = np.where(mark_run_starts(groups), -1, differs.argmax(axis=1))
        states = np.full(len(words), _FINAL_STATE)
        degrees = [np.zeros(1, np.int64)]
        arcs = []
        n_states = 1
        for column in reversed(range(words.shape[1])):
            active_rows = np.flatnonzero(words[:, column] != BLANK)
            rows = active_rows[prefix_len[active_rows] <= column]
            bounds = np.append(np.flatnonzero(prefix_len[rows] < column), len(rows))
            unique_idx, inverse = distinct(
                _arc_signatures(
                    states[rows] << _LABEL_BITS | words[rows, column], bounds
                )
            )
            degrees.append(np.diff(bounds)[unique_idx])
            state, offset = enumerate_groups(degrees[-1])
            start = bounds[unique_idx][state]
            arc_rows = rows[start + offset]
            arcs.append(
                (words[arc_rows, column], states[arc_rows], arc_rows - rows[start])
            )
            states[active_rows] = (
                n_states + inverse[np.cumsum(prefix_len[active_rows] < column) - 1]
            )
            n_states += len(unique_idx)

        heights = np.repeat(np.arange(len(degrees)), list(map(len, degrees)))
        degrees = np.concatenate(degrees)
        letters, targets, rank_offsets = map(np.concatenate, zip(*arcs))
        arc_keys = np.repeat(np.arange(n_states), degrees) << _LABEL_BITS | letters
        return (
            cls(
                counts_to_offsets(degrees),
                heights,
                letters,
                targets,
                rank_offsets,
                arc_keys,
            ),
            states,
        )

    def find_arcs(
        self, states: np.ndarray, letters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index (or insertion point) of each state's arc for the given letter, and whether it exists."""
        search_keys = states << _LABEL_BITS | letters
        arcs = np.searchsorted(self.arc_keys, search_keys)
        return arcs, self.arc_keys.take(arcs, mode="clip") == search_keys


class _States(NamedTuple):
    """Composition states as parallel arrays of upper acceptor, transducer and lower acceptor states."""

    upper: np.ndarray
    edit: np.ndarray
    lower: np.ndarray


class _Arcs(NamedTuple):
    """Composition arcs from one height of the lower tape to the next, with rank offsets for both tapes."""

    sources: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray


def find_accepted_pairs(
    acceptor: Acceptor, upper: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the composition from pairs of initial states and enumerate its accepting paths.

    Returns, for each path, the index of its initial state pair and the ranks of its upper and lower words.
    """
    pairs_by_height = [
        np.flatnonzero(acceptor.heights[lower] == h)
        for h in range(acceptor.heights.max(), -1, -1)
    ]
    initial_ids, levels, is_final = _compose(acceptor, upper, lower, pairs_by_height)
    paths = np.empty((0, 4), np.int64)
    for pairs, states, arcs in zip(
        pairs_by_height, initial_ids, _trim_dead_ends(levels, is_final)
    ):
        # Each row holds a path's current state, its initial pair index, and its running upper and lower ranks.
        paths = np.vstack(
            [
                paths,
                np.column_stack([states, pairs, np.zeros((len(pairs), 2), np.int64)]),
            ]
        )
        start, end = (
            np.searchsorted(arcs.sources, paths[:, 0], side)
            for side in ("left", "right")
        )
        path_idx, offset = enumerate_groups(end - start)
        paths, arc_idx = paths[path_idx], start[path_idx] + offset
        paths[:, 0] = arcs.targets[arc_idx]
        paths[:, 2:] += arcs.skipped[arc_idx]
    return paths[:, 1], paths[:, 2:]


def _compose(
    acceptor: Acceptor,
    upper: np.ndarray,
    lower: np.ndarray,
    pairs_by_height: list[np.ndarray],
) -> tuple[list[np.ndarray], list[_Arcs], np.ndarray]:
    """Build the reachable composition; return initial state ids and arcs by height, and the last level's final mask."""
    empty = np.empty(0, np.int64)
    frontier = _States(empty, empty, empty)
    sources = empty
    rank_offsets = empty
    initial_ids, levels = [], []
    for pairs in pairs_by_height:
        initial = _States(upper[pairs], np.full(len(pairs), _UNEDITED), lower[pairs])
        states = _States(*map(np.concatenate, zip(frontier, initial)))
        unique_idx, state_ids = distinct(
            distinct(states.upper << 32 | states.lower)[1] << 32 | states.edit - _EDITED
        )
        levels.append(_Arcs(sources, state_ids[: len(sources)], rank_offsets))
        initial_ids.append(state_ids[len(sources) :])
        states = _States(*(field[unique_idx] for field in states))
        sources, frontier, rank_offsets = _advance_states(acceptor, states)
    return (
        initial_ids,
        levels[1:],
        (states.edit == _EDITED) & (states.upper == _FINAL_STATE),
    )


def _advance_states(
    acceptor: Acceptor, states: _States
) -> tuple[np.ndarray, _States, np.ndarray]:
    """Expand all transitions that consume one lower-tape letter; return their sources, targets and rank offsets."""
    source, offset = enumerate_groups(
        acceptor.first_arc[states.lower + 1] - acceptor.first_arc[states.lower]
    )
    upper, edit, lower = (field[source] for field in states)
    lower_arc = acceptor.first_arc[lower] + offset
    letter = acceptor.letters[lower_arc]
    upper_arc, exists = acceptor.find_arcs(upper, letter)
    # The difference in remaining length determines whether a substitution or an insertion can reach a final state.
    height_diff = np.where(
        edit == _UNEDITED, acceptor.heights[lower] - acceptor.heights[upper], -1
    )

    copied = np.flatnonzero(exists & (edit != letter))
    replaced, upper_offset = enumerate_groups(
        (upper_arc - acceptor.first_arc[upper]) * (height_diff == 0)
    )
    inserted = np.flatnonzero(height_diff == 1)
    transitions = np.concatenate([copied, replaced, inserted])
    input_arcs = np.concatenate(
        [upper_arc[copied], acceptor.first_arc[upper[replaced]] + upper_offset]
    )
    edits = (
        np.where(edit[copied] == _UNEDITED, _UNEDITED, _EDITED),
        np.full(len(replaced), _EDITED),
        letter[inserted],
    )
    targets = _States(
        np.concatenate([acceptor.targets[input_arcs], upper[inserted]]),
        np.concatenate(edits),
        acceptor.targets[lower_arc[transitions]],
    )
    rank_offsets = (
        np.pad(acceptor.skipped[input_arcs], (0, len(inserted))),
        acceptor.skipped[lower_arc[transitions]],
    )
    return source[transitions], targets, np.column_stack(rank_offsets)


def _trim_dead_ends(levels: list[_Arcs], is_final: np.ndarray) -> list[_Arcs]:
    """Prune arcs that cannot reach a final state and sort the rest by source."""
    trimmed = []
    live_states = np.flatnonzero(is_final)
    for arcs in reversed(levels):
        live_arcs = np.flatnonzero(np.isin(arcs.targets, live_states))
        live_arcs = live_arcs[np.argsort(arcs.sources[live_arcs], kind="stable")]
        trimmed.append(_Arcs(*(field[live_arcs] for field in arcs)))
        live_states = trimmed[-1].sources
    return trimmed[::-1]


def _arc_signatures(arcs: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the arcs between consecutive bounds as one binary value for equality comparison."""
    buffers = [None, pa.py_buffer(bounds * arcs.itemsize), pa.py_buffer(arcs)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
