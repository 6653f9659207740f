"""Map-side step of connected components: edge contraction within a partition."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Two million edges per step at Spark's default of 10,000 rows per Arrow batch.
BATCHES_PER_STEP = 200

CONTRACTED_SCHEMA = "node bigint, root bigint, rank bigint"


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within each chunk of edges.

    Input rows are edges of the form ``(a, b, a_rank, b_rank)``.
    """
    while chunk := list(islice(batches, BATCHES_PER_STEP)):
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, first_idx, edges = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        ranks = np.append(a_rank, b_rank)[first_idx]
        rank_order = np.argsort(ranks, kind="stable")
        edges = np.argsort(rank_order)[edges].reshape(2, -1)

        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]

        columns = [nodes[rank_order], nodes[rank_order[root]], ranks[rank_order[root]]]
        yield pa.record_batch(columns, names=["node", "root", "rank"])
