"""Byte-pair merging in near-linear time, regardless of pre-token length."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


class RankQueue(dict[int, list[int]]):
    """A bucket queue of positions keyed by merge rank, indexed by a three-level bitmap of non-empty buckets.

    A set bit marks a non-empty bucket or a non-zero 64-bit word in the level below, so finding the lowest rank takes
    three find-first-set operations regardless of queue size. Add entries with ``queue[rank].append(position)``,
    which is also safe while the queue is being drained.
    """

    def __init__(self, n_ranks: int) -> None:
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._root = 0

    def __missing__(self, rank: int) -> list[int]:
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)
        return self.setdefault(rank, [])

    def drain(self, limit: int) -> Iterator[tuple[int, list[int]]]:
        """Repeatedly pop and yield the lowest rank and its sorted positions while that rank is below ``limit``."""
        leaves, branches = self._leaves, self._branches
        while root := self._root:
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            if rank >= limit:
                return

            leaves[leaf] = leaf_bits = leaf_bits & (leaf_bits - 1)
            if not leaf_bits:
                branches[branch] = branch_bits = branch_bits & (branch_bits - 1)
                if not branch_bits:
                    self._root = root & (root - 1)
            yield rank, sorted(self.pop(rank))


class PairMerger:
    """Encodes pre-tokens as token ids by merging adjacent pairs, lowest rank then leftmost, until no merge applies.

    Pre-tokens in a batch share one queue, so each rank is looked up once for the whole batch.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._no_rank = max(ranks.values()) + 1
        self._byte_ranks = np.array(
            [ranks.get(byte.to_bytes(), self._no_rank) for byte in range(1 << 8)]
        )
        self._pair_ranks = np.array(
            [ranks.get(pair.to_bytes(2), self._no_rank) for pair in range(1 << 16)]
        )

    def encode(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each pre-token. Pre-tokens already in the vocabulary map directly to one id."""
        no_rank = self._no_rank
        piece_ranks = np.array(
            [self._ranks.get(piece, no_rank) for piece in pieces], np.int64
        )
        # For in-vocabulary pre-tokens, keep only the first byte as a placeholder.
        pieces = [
            piece if rank == no_rank else piece[:1]
            for piece, rank in zip(pieces, piece_ranks.tolist())
        ]
        data = b"".join(pieces)
        bounds = np.cumsum([0, *map(len, pieces)])
        ids = np.array(self._merged(data, bounds), np.int32)
        ids[bounds[:-1][piece_ranks < no_rank]] = piece_ranks[piece_ranks < no_rank]
        starts = np.flatnonzero(ids < no_rank)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds).astype(np.int32), ids[starts]
        )

    def _merged(self, data: bytes, bounds: np.ndarray) -> list[int]:
        """Return the rank of the token starting at each byte, or ``_no_rank`` if none. Tokens never cross ``bounds``.

        Tokens form a doubly linked list indexed by start offset. A merge invalidates the pairs on either side; their
        stale queue entries are deleted lazily, by skipping them when they are popped.
        """
        get_rank = self._ranks.get
        no_rank = self._no_rank
        size = len(data)
        codes = np.frombuffer(data, np.uint8).astype(np.intp)
        boundary_mask = np.zeros(size + 1, bool)
        boundary_mask[bounds] = True
        initial_ranks = np.where(
            boundary_mask[1:],
            no_rank,
            self._pair_ranks[codes << 8 | np.roll(codes, -1)],
        )
        queue = self._queue_of(initial_ranks)
        pair_rank = initial_ranks.tolist()
        is_boundary = boundary_mask.tolist()
        token_rank = self._byte_ranks[codes].tolist()
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))

        def merge_below(limit: int) -> Iterator[int]:
            """Apply merges ranked below ``limit``, yielding the current rank when a lower-ranked pair is created."""
            for rank, starts in queue.drain(limit):
                for start in starts:
                    if pair_rank[start] != rank:
                        continue
                    right_start = next_start[start]
                    next_start[start] = stop = next_start[right_start]
                    prev_start[stop] = start
                    token_rank[start] = rank
                    token_rank[right_start] = pair_rank[right_start] = pair_rank[
                        start
                    ] = left_rank = right_rank = no_rank
                    if not is_boundary[stop]:
                        pair_rank[start] = right_rank = get_rank(
                            data[start : next_start[stop]], no_rank
                        )
                        if right_rank < no_rank:
                            queue[right_rank].append(start)
                    if not is_boundary[start]:
                        left_start = prev_start[start]
                        pair_rank[left_start] = left_rank = get_rank(
                            data[left_start:stop], no_rank
                        )
                        if left_rank < no_rank:
                            queue[left_rank].append(left_start)
                    if left_rank < rank or right_rank < rank:
                        yield rank

        # A merge can create a lower-ranked pair, which must be processed before the rest of the current bucket.
        stack = [merge_below(no_rank)]
        while stack:
            if (paused_rank := next(stack[-1], None)) is None:
                stack.pop()
            else:
                stack.append(merge_below(paused_rank))
        return token_rank

    def _queue_of(self, pair_ranks: np.ndarray) -> RankQueue:
        queue = RankQueue(self._no_rank)
        order = np.argsort(pair_ranks, kind="stable")
        order = order[: np.count_nonzero(pair_ranks < self._no_rank)]
        ranks, bucket_starts = np.unique(pair_ranks[order], return_index=True)
        positions = order.tolist()
        for rank, (start, stop) in zip(
            ranks.tolist(), pairwise([*bucket_starts.tolist(), len(order)])
        ):
            queue[rank].extend(positions[start:stop])
        return queue
