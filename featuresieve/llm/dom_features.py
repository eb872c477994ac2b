"""Flatten a batch of DOM trees into arrays and compute per-element model features."""

from collections.abc import Sequence

import numpy as np

from featuresieve.llm.batches import prefix_sums
from featuresieve.llm.dom import Cue, Kind, Page

_RATIO_THRESHOLDS = (0.02, 0.2, 0.5, 0.8, 0.98)
_LENGTH_THRESHOLDS = (1, 20, 80, 320)


class DomForest:
    """Flattened DOM trees. ``levels[d]`` indexes elements at depth ``d``; a root is its own parent."""

    def __init__(self, pages: Sequence[Page]):
        sizes = [len(page.elements) for page in pages]
        self.bounds = prefix_sums(sizes)
        self.root = np.repeat(self.bounds[:-1], sizes)
        elements = np.array(
            [element for page in pages for element in page.elements], np.int64
        )
        parent, depth, self.kind, self.cue, is_content = elements.T
        self.parent = parent + self.root
        self.is_content = is_content.astype(bool)
        self.own_chars = np.concatenate([page.chars for page in pages])
        self.own_link_chars = np.concatenate([page.link_chars for page in pages])
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        self.chars = self.in_subtree(self.own_chars)
        self.page_share = (self.chars / np.maximum(self.chars[self.root], 1)).astype(
            np.float32
        )

    def in_subtree(
        self, values: np.ndarray, stop_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum values over each subtree. Elements in ``stop_mask`` do not propagate to their parent."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            children = level if stop_mask is None else level[~stop_mask[level]]
            np.add.at(sums, self.parent[children], sums[children])
        return sums

    def in_children(self, values: np.ndarray) -> np.ndarray:
        is_child = self.parent != np.arange(len(values))
        return np.bincount(self.parent, values * is_child, len(values))


def element_features(forest: DomForest) -> np.ndarray:
    """Return a row of language-independent, one-hot encoded features for each element.

    *Prose* is text outside links and outside elements whose tag or cue marks them as boilerplate.
    """
    kind = forest.kind
    cue = forest.cue
    parent = forest.parent
    chars = forest.chars
    is_header = (kind == Kind.HEADER) | (cue == Cue.HEADER)
    is_boilerplate = np.isin(kind, [Kind.FURNITURE, Kind.FORM]) | (cue >= Cue.FURNITURE)
    is_text = np.isin(kind, [Kind.TITLE, Kind.HEADING, Kind.PARAGRAPH])
    role = np.select([is_boilerplate, is_header, is_text], [1, 2, 3], 0)

    def has_descendant(mask: np.ndarray) -> np.ndarray:
        return forest.in_subtree(mask, is_boilerplate) > mask

    def in_sibling_subtree(mask: np.ndarray) -> np.ndarray:
        has_match = (forest.in_subtree(mask, is_boilerplate) > 0) & ~is_boilerplate
        return forest.in_children(has_match)[parent] > has_match

    def bin_ratio(
        numerator: np.ndarray, denominator: np.ndarray
    ) -> tuple[np.ndarray, int]:
        return (
            np.digitize(numerator / np.maximum(denominator, 1), _RATIO_THRESHOLDS),
            len(_RATIO_THRESHOLDS) + 1,
        )

    prose = forest.in_subtree(forest.own_chars - forest.own_link_chars, is_boilerplate)
    direct_prose = (
        forest.own_chars
        - forest.own_link_chars
        + forest.in_children(prose * (role == 3))
    )
    is_title = kind == Kind.TITLE
    is_article = kind == Kind.ARTICLE
    has_content_cue = (cue == Cue.CONTENT) | (kind == Kind.MAIN)
    is_titled_header = (role == 2) & has_descendant(is_title)

    # Each categorical feature is a pair of (category code per element, cardinality).
    role_features = [
        (np.digitize(chars, _LENGTH_THRESHOLDS), len(_LENGTH_THRESHOLDS) + 1),
        bin_ratio(forest.in_subtree(forest.own_link_chars), chars),
        bin_ratio(chars, chars[forest.root]),
        bin_ratio(prose, prose[parent] + prose * is_boilerplate),
        bin_ratio(direct_prose, prose),
        (prose[forest.root] > 0, 2),
        (
            2 * (forest.in_children(is_title) > 0)
            + (forest.in_children(is_titled_header) > 0),
            4,
        ),
        *(
            (2 * has_descendant(mask) + in_sibling_subtree(mask), 4)
            for mask in (is_title, is_article, has_content_cue)
        ),
    ]
    features = [(kind, len(Kind)), (cue, len(Cue))]
    features += [
        (role * n_codes + codes, 4 * n_codes) for codes, n_codes in role_features
    ]
    return np.hstack(
        [np.eye(n_codes, dtype=bool)[codes] for codes, n_codes in features]
    )
