"""Exact nearest neighbour search over sparse vectors with positive weights, using a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from dropwise.llm.arrays import offsets_to_segment_ids, ranges, run_heads

BLOCK_VECTORS = 64


@dataclass
class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of consecutive vectors and stores each block's max weight.

    A cell holds one term's postings in one block. Empty cells are not stored, so rare terms use little memory.
    """

    vectors: np.ndarray  # Vector ID of each posting, sorted by term and vector.
    weights: np.ndarray
    first_cells: np.ndarray  # Offset of each term's first cell.
    starts: np.ndarray  # Offset of each cell's first posting.
    blocks: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(
        cls,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_VECTORS,
    ) -> "BlockMaxIndex":
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        vectors = offsets_to_segment_ids(offsets)[order].astype(np.int32)
        weights = weights[order]
        blocks = vectors // block_size
        cell_starts = np.flatnonzero(run_heads(terms) | run_heads(blocks))
        first_cells = np.searchsorted(terms[cell_starts], np.arange(n_terms + 1))
        posting_offsets = np.append(cell_starts, len(terms))
        return cls(
            vectors,
            weights,
            first_cells,
            posting_offsets,
            blocks[cell_starts],
            np.maximum.reduceat(weights, cell_starts),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of up to `k` vectors with the largest positive inner product, lowest ID first on ties.

        Blocks are scored in descending order of upper bound, until no remaining block can change the result.
        """
        cell_counts = self.first_cells[terms + 1] - self.first_cells[terms]
        cells = ranges(self.first_cells[terms], cell_counts)
        query_weights = np.repeat(weights, cell_counts)
        blocks = self.blocks[cells]
        upper_bounds = np.bincount(blocks, self.maxima[cells] * query_weights) * (
            1 + 1e-12
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            selected = np.flatnonzero(
                np.bincount(pending[:batch_size], minlength=len(upper_bounds))[blocks]
            )
            starts = self.starts[cells[selected]]
            ends = self.starts[cells[selected] + 1]
            postings = ranges(starts, ends - starts)
            products = self.weights[postings] * np.repeat(
                query_weights[selected], ends - starts
            )
            candidate_ids, inverse = np.unique(
                self.vectors[postings], return_inverse=True
            )
            top_ids = np.append(top_ids, candidate_ids)
            scores = np.append(scores, np.bincount(inverse, products))
            order = np.lexsort([top_ids, -scores])[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores
