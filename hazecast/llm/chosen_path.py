"""Configuration and subtree search for chosen-path trees (Christiani, Pagh and Sivertsen, 2018)."""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from hazecast.llm.batches import lengths_to_offsets, find_run_offsets
from hazecast.operators.tasks import register_module_by_value

# Number of MinHash tokens per document, used for branching below the root. One byte of each is stored.
SKETCH_TOKENS = 128


@dataclass(frozen=True)
class ChosenPath:
    """Settings for linking sets of ``shingle_words``-word shingles with a Jaccard similarity of at least ``percent``.

    ``recall`` is the probability of finding a pair that is exactly at the threshold and must share a path down to
    ``max_depth``. More similar pairs, and pairs that reach a leaf near the root (as nearly all do), are missed far
    less often. A node is a leaf if at most ``leaf_docs`` of its documents are outside its largest component. One
    task holds the sketches of about ``task_docs`` documents, or twice ``task_shingles`` shingles.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.99
    max_depth: int = 16
    leaf_docs: int = 250
    task_docs: int = 50_000
    task_shingles: int = 2_000_000
    seed: int = 0

    @property
    def branching(self) -> float:
        """Mean number of tokens a node branches on, so that a pair at the threshold shares one child on average."""
        return 100 / self.percent

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach ``recall``."""
        frac_part, int_part = math.modf(self.branching)
        survival = 1.0
        for _ in range(self.max_depth):
            miss_prob = 1 - survival / self.branching
            survival = 1 - miss_prob**int_part * (1 - frac_part + frac_part * miss_prob)
        return (
            1
            if survival >= self.recall
            else math.ceil(math.log1p(-self.recall) / math.log1p(-survival))
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching sketch tokens for a candidate pair. Rejects 1 in 100,000 pairs at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            SKETCH_TOKENS * threshold
            - 4.4 * math.sqrt(SKETCH_TOKENS * threshold * (1 - threshold))
        )


class LinkSearch:
    """Searches a subtree for links between documents with different ``labels`` (zero-based component IDs).

    Linked documents get the same label and are not compared again, so a cluster of near-duplicates costs about one
    comparison per member. If ``sets`` is given, every link is verified against it; otherwise similar sketches suffice.
    """

    def __init__(
        self,
        plan: ChosenPath,
        sketches: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        sets: Sequence[np.ndarray] = (),
    ):
        self.plan = plan
        self.sketches = sketches
        self.sizes = sizes
        self.labels = labels
        self.sets = sets
        self.links: list[tuple[int, int, int]] = []

    def explore(self, members: np.ndarray, node: int, depth: int) -> None:
        """Search the subtree, appending (document, match, matching token count) to ``links`` for each label merge."""
        self._link(self._most_typical(members), members)
        labels = self.labels[members]
        minority_docs = members[labels != np.bincount(labels).argmax()]
        if len(minority_docs) <= self.plan.leaf_docs or depth >= self.plan.max_depth:
            for doc in minority_docs.tolist() if len(members) > 2 else ():
                self._link(doc, members)
            return
        rng = random.Random(node)
        for position in rng.sample(
            range(SKETCH_TOKENS), int(self.plan.branching + rng.random())
        ):
            sorted_members = members[
                np.argsort(self.sketches[members, position], kind="stable")
            ]
            tokens = self.sketches[sorted_members, position]
            for start, end in pairwise(find_run_offsets(tokens).tolist()):
                if end - start > 1:
                    self.explore(
                        sorted_members[start:end],
                        hash((node, position, int(tokens[start]))),
                        depth + 1,
                    )

    def _most_typical(self, members: np.ndarray) -> int:
        if len(members) <= 2:
            return int(members[0])
        sketches = self.sketches[members]
        median_sketch = np.partition(sketches, len(members) // 2, axis=0)[
            len(members) // 2
        ]
        return int(members[_count_matching_tokens(sketches, median_sketch).argmax()])

    def _link(self, doc: int, members: np.ndarray) -> None:
        candidates = members[self.labels[members] != self.labels[doc]]
        match_counts = _count_matching_tokens(
            self.sketches[candidates], self.sketches[doc]
        )
        matches = np.flatnonzero(match_counts >= self.plan.least_agreement)
        if len(matches):
            matches = matches[self._similar(doc, candidates[matches])]
        if not len(matches):
            return
        matches = matches[np.argsort(match_counts[matches], kind="stable")]
        best_match_by_label = dict(
            zip(self.labels[candidates[matches]].tolist(), matches.tolist())
        )
        self.links += [
            (int(candidates[i]), doc, int(match_counts[i]))
            for i in best_match_by_label.values()
        ]
        is_merged = np.zeros(len(self.labels), bool)
        is_merged[list(best_match_by_label)] = True
        self.labels[is_merged[self.labels]] = self.labels[doc]

    def _similar(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates that meet the Jaccard threshold. Without sets, use the size-based upper bound."""
        sizes = self.sizes[candidates]
        if not self.sets:
            overlap = np.minimum(sizes, self.sizes[doc])
        else:
            doc_set = self.sets[doc]
            shingles = np.concatenate(
                [self.sets[other] for other in candidates.tolist()]
            )
            is_shared = (
                doc_set.take(np.searchsorted(doc_set, shingles), mode="clip")
                == shingles
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
        return 100 * overlap >= self.plan.percent * (sizes + self.sizes[doc] - overlap)


def _count_matching_tokens(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return np.bitwise_count((sketches == sketch).view(np.uint64)).sum(axis=1)


register_module_by_value(__name__)
