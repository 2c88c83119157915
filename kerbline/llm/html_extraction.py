"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A logistic classifier assigns each block a content cost and a boilerplate cost, which become its edge capacities to
the source and sink. Blocks that are consecutive, or close in the element tree, are connected by edges that penalise
differing labels. Maximum flow then finds the minimum-cost labelling of the whole page.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.block_features import PRIOR_WEIGHTS, extract_block_features
from kerbline.llm.blocks import TextBlock, map_texts
from kerbline.llm.frames import named, deterministic_uniform
from kerbline.llm.html_blocks import Page
from kerbline.llm.min_cut import solve_min_cut
from kerbline.llm.trees import sigmoid

TRAINING_PAGES = 500
MAX_TRAINING_BLOCKS = 10_000

# Capacities are integers in thousandths of a nat, so that flows cancel exactly.
CAPACITY_SCALE = 1000
# Blocks further apart than this in the tree get the minimum edge weight.
MAX_TREE_DISTANCE = 8


@dataclass(frozen=True)
class Extractor:
    """Classifier weights in `PRIOR_WEIGHTS` order, and penalties in nats for labelling neighbours differently."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    adjacency: float = 2.0
    kinship: float = 1.0

    def main_text(self, html: str) -> str:
        """Return the page's content blocks, one per line."""
        page = Page(html)
        # The cut depends only on the difference between a block's two costs, which is its log-odds.
        gains = (
            np.rint(extract_block_features(page) @ self.weights * CAPACITY_SCALE)
            .astype(int)
            .tolist()
        )
        edges = [
            (a, b, round(cost * CAPACITY_SCALE))
            for a, b, cost in self._smoothness(page)
        ]
        return "\n".join(
            block.text
            for block, is_content in zip(page.blocks, solve_min_cut(gains, edges))
            if is_content
        )

    def _smoothness(self, page: Page) -> Iterator[tuple[int, int, float]]:
        """Yield edges from each block to its predecessor and, if not adjacent, to its previous matching sibling."""
        containers = page.holders()
        last_sibling_index: dict[tuple, int] = {}
        for index, container in enumerate(containers):
            if index:
                a = containers[index - 1]
                b = container
                distance = 0
                while a is not b and distance < MAX_TREE_DISTANCE:
                    a, b = (
                        (page.elements[a.parent], b)
                        if a.depth >= b.depth
                        else (a, page.elements[b.parent])
                    )
                    distance += 1
                yield index - 1, index, self.adjacency / 2 ** max(distance - 2, 0)
            sibling_key = container.parent, container.tag, container.names
            if last_sibling_index.get(sibling_key, index) < index - 1:
                yield last_sibling_index[sibling_key], index, self.kinship
            last_sibling_index[sibling_key] = index


def fit_extractor(
    pages: DataFrame,
    *,
    training_pages: int = TRAINING_PAGES,
    max_training_blocks: int = MAX_TRAINING_BLOCKS,
    prior_strength: float = 20.0,
    html_column: str = "html",
    main_text_column: str | None = None,
) -> Extractor:
    """Fit the classifier on at most `max_training_blocks` blocks from about `training_pages` hash-sampled pages.

    A block is labelled as content if it matches a line of `main_text_column`. Without that column, labels are derived
    from article markup on the pages that have it. Each page is also included with markup hints disabled, so that the
    model generalises to pages without semantic markup. A Gaussian prior regularises the weights towards
    `PRIOR_WEIGHTS`, which are returned unchanged if no block has a label.
    """
    feature_names = list(PRIOR_WEIGHTS)

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            page = Page(row["html"])
            with_markup, without_markup = (
                dict(zip(feature_names, extract_block_features(page, use_markup).T))
                for use_markup in (True, False)
            )
            if main_text_column:
                lines = set(row["wanted"].split("\n"))
                label = np.array([block.text in lines for block in page.blocks], float)
            elif with_markup["in_article"].any():
                label = with_markup["in_article"] * (1 - with_markup["in_furniture"])
            else:
                continue
            yield from (
                pa.record_batch({**features, "label": label})
                for features in (with_markup, without_markup)
            )

    target_text = named(main_text_column) if main_text_column else F.lit("")
    non_null_pages = pages.select(
        named(html_column).alias("html"), target_text.alias("wanted")
    ).dropna()
    sampled = non_null_pages.filter(
        deterministic_uniform("html") * pages.count() < training_pages
    ).distinct()
    sanitised = sampled.select(
        *(F.make_valid_utf8(name).alias(name) for name in sampled.columns)
    )
    blocks = sanitised.mapInArrow(
        generate_examples,
        ", ".join(f"{name} double" for name in (*feature_names, "label")),
    )
    # Deduplicate blocks with identical features and label into one weighted example.
    weighted_examples = (
        blocks.groupBy(*blocks.columns)
        .count()
        .orderBy(deterministic_uniform(*blocks.columns))
        .limit(max_training_blocks)
    )
    *features, labels, counts = (
        column.to_numpy() for column in weighted_examples.toArrow().columns
    )

    design = np.column_stack(features)
    prior = np.array(Extractor.weights)
    weights = prior.copy()
    # Use an upper bound on the Hessian so that no step can overshoot.
    inverse_hessian_bound = np.linalg.inv(
        design.T * counts @ design / 4 + prior_strength * np.eye(len(prior))
    )
    for _ in range(500):
        gradient = (
            labels - sigmoid(design @ weights)
        ) * counts @ design - prior_strength * (weights - prior)
        weights += inverse_hessian_bound @ gradient
    return Extractor(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame,
    extractor: Extractor = Extractor(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for each input row, without a shuffle.

    Pages are parsed in full, even if long or malformed. Character references are decoded, whitespace within a block
    is collapsed, and blocks end at block-level tags and at `<br>`. Null or empty HTML produces an empty string,
    and ties between the two labels resolve to boilerplate. Null and duplicate ids and URLs pass through, other
    columns are ignored, and empty input produces empty output.
    """

    def extract(block: TextBlock) -> pa.Array:
        return pa.array(
            [
                extractor.main_text(html.decode(errors="replace"))
                for html in block.texts()
            ],
            pa.string(),
        )

    text = map_texts(named(html_column), extract, "string")
    extracted = pages.select(
        named(id_column).alias("page_id"),
        named(url_column).alias("url"),
        text.alias("text"),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
