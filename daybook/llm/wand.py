"""An inverted index that uses block-max WAND to find all items scoring at least a threshold.

Items have integer ids, and a block is a range of ids, as in Dimopoulos, Nepomnyachiy and Suel,
"Optimizing Top-k Document Retrieval Strategies for Block-Max Indexes" (2013). Live blocks, in which
a query could reach the threshold, are identified for a batch of queries at once. Cursors advance
from pivot to pivot only within live blocks, and each step is vectorized across all of them.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from daybook.llm import arrays

BLOCK_ITEMS = 16
# Queries are batched until they touch this many sections and blocks.
WORK_PER_PASS = 1 << 18

# Upper bounds and scores are summed in different orders; rounding must not put a bound too low.
_BOUND_MARGIN = 1 + 1e-9


class BlockMaxIndex:
    """An index of (term, item, impact) postings, scored by summing impacts over a query's terms."""

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray
    ) -> None:
        order = np.lexsort((items, terms))
        terms = terms[order]
        self._impacts = impacts[order]
        blocks, offsets = np.divmod(items[order], BLOCK_ITEMS)
        # A section holds one term's postings within one block, with a bitmap of its items.
        starts = self._section_starts = arrays.run_offsets(terms, blocks)[:-1]
        self._section_blocks = blocks[starts]
        self._section_items = np.bitwise_or.reduceat(1 << offsets, starts)
        self._section_bounds = (
            np.maximum.reduceat(self._impacts, starts) * _BOUND_MARGIN
        )
        self._term_sections = arrays.run_offsets(terms[starts])
        self._terms = terms[starts][self._term_sections[:-1]]
        self._blocks = blocks.max(initial=0) + 1
        section_terms = arrays.parent_indices(np.diff(self._term_sections))
        self._section_keys = section_terms * self._blocks + self._section_blocks

    def term_numbers(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and the term ids of the terms found in the index."""
        return arrays.find_in_sorted(terms, self._terms)

    def score(self, terms: np.ndarray, item: int) -> float:
        """Return an item's score for a single query, given as term ids."""
        block, offset = divmod(item, BLOCK_ITEMS)
        keys = arrays.distinct(terms) * self._blocks + block
        _, sections = arrays.find_in_sorted(keys, self._section_keys)
        has_item = self._section_items[sections] & (1 << offset) != 0
        return float(self._impacts_at(sections[has_item], 1 << offset).sum())

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, item, score) reaching a positive threshold, sorted by query and item.

        The parallel arrays hold (query id, term id) pairs. Duplicate pairs count once.
        """
        term_count = max(len(self._terms), 1)
        queries, terms = np.divmod(
            arrays.distinct(queries * term_count + terms), term_count
        )
        counts = self._term_sections[terms + 1] - self._term_sections[terms]
        query_offsets = arrays.run_offsets(queries)
        work_before = (
            arrays.lengths_to_offsets(counts)[query_offsets[:-1]]
            + queries[query_offsets[:-1]] * self._blocks
        )
        for start, end in pairwise(
            query_offsets[arrays.run_offsets(work_before // WORK_PER_PASS)]
        ):
            sections = arrays.expand_ranges(
                self._term_sections[terms[start:end]], counts[start:end]
            )
            # A cell is a (query, block) pair.
            first_cells = (queries[start:end] - queries[start]) * self._blocks
            cells = (
                np.repeat(first_cells, counts[start:end])
                + self._section_blocks[sections]
            )
            is_live = (np.bincount(cells, self._section_bounds[sections]) >= threshold)[
                cells
            ]
            hits = self._wand(cells[is_live], sections[is_live], threshold)
            for cell, offset, score in sorted(hits):
                query, block = divmod(cell, int(self._blocks))
                yield int(queries[start]) + query, block * BLOCK_ITEMS + offset, score

    def _wand(
        self, cells: np.ndarray, sections: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (cell, offset within the block, score) that reaches the threshold.

        Each section has a cursor: a bitmap of its remaining items. A cell's pivot is the first item
        where the cursors' cumulative upper bound reaches the threshold. Earlier items are skipped.
        """
        live_cells, cells = np.unique(cells, return_inverse=True)
        cursors = self._section_items[sections]
        while len(cursors):
            positions = cells * BLOCK_ITEMS + np.bitwise_count((cursors & -cursors) - 1)
            bounds = np.bincount(
                positions, self._section_bounds[sections], len(live_cells) * BLOCK_ITEMS
            )
            # A cell with no pivot gets the offset just past its block, which exhausts its cursors.
            pivots = (bounds.reshape(-1, BLOCK_ITEMS).cumsum(axis=1) < threshold).sum(
                axis=1
            )
            pivot_bits = 1 << pivots[cells]

            at_pivot = np.flatnonzero(cursors & pivot_bits)
            impacts = self._impacts_at(sections[at_pivot], pivot_bits[at_pivot])
            scores = np.bincount(cells[at_pivot], impacts, len(live_cells))
            yield from zip(
                *(
                    arr[scores >= threshold].tolist()
                    for arr in (live_cells, pivots, scores)
                )
            )

            cursors = cursors & -(pivot_bits << 1)
            active = np.flatnonzero(cursors)
            cells = cells[active]
            sections = sections[active]
            cursors = cursors[active]

    def _impacts_at(
        self, sections: np.ndarray, item_bits: np.ndarray | int
    ) -> np.ndarray:
        posting_offsets = np.bitwise_count(
            self._section_items[sections] & (item_bits - 1)
        )
        return self._impacts[self._section_starts[sections] + posting_offsets]
