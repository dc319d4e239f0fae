"""Training and inference for the main-text extractor."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.llm.batches import RaggedArray, to_list_array
from hoptally.llm.extraction.dom import DomForest
from hoptally.llm.extraction.features import node_features
from hoptally.llm.frames import (
    Fields,
    apply_text_kernel,
    sanitize_text,
    store,
    with_struct_fields,
)
from hoptally.sources.scratch import scratch_folder

MAX_TRAINING_PAGES = 2000


@dataclass(frozen=True)
class Extractor:
    """Gradient-boosted trees flattened into node arrays, so a page can be parsed and scored in the same task.

    A leaf is its own left and right child, and its `value` is already scaled by its tree's weight.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the raw margin for each row: half the log-odds that its node contains main text."""
        rows = np.arange(len(features))
        margins = np.zeros(len(features))
        for root in self.roots:
            nodes = np.full(len(features), root)
            for _ in range(self.depth):
                nodes = self.children[
                    nodes,
                    (features[rows, self.feature[nodes]] > self.threshold[nodes]).view(
                        np.int8
                    ),
                ]
            margins += self.value[nodes]
        return margins


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    num_trees: int = 10,
    max_depth: int = 8,
) -> Extractor:
    """Train an extractor on `html, main_text` rows, sampling the `max_pages` rows with the smallest HTML hashes.

    A text node is labelled positive if it matches a line of `main_text`, as is any element that contains it.
    """
    spark = labelled_df.sparkSession
    sample_df = (
        labelled_df.select("html", "main_text")
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    schema_ddl = "nodes ARRAY<STRUCT<features: ARRAY<FLOAT>, label: DOUBLE>>"
    examples = apply_text_kernel(
        _build_training_examples, schema_ddl, "html", sanitize_text("main_text")
    )
    examples = store(
        sample_df.select(examples.alias("page")).select(F.inline("page.nodes")),
        "page-nodes",
    )
    if examples.isEmpty():
        raise ValueError("There are no labelled pages with text to learn from")
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        seed=0,
    )
    return _model_to_extractor(
        spark,
        classifier.fit(examples.withColumn("features", array_to_vector("features"))),
    )


def extract_main_text(
    pages: DataFrame, extractor: Extractor, html_column: str = "html"
) -> DataFrame:
    """Add each page's main `text` and its `n_chars`, `n_blocks` and `n_blocks_kept` counts, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. A `<br>` ends a block. Null or empty HTML yields an empty string, and text without markup
    is a single block. Pages are processed independently, so duplicate rows get identical results.
    """
    schema_ddl = "text STRING, n_chars BIGINT, n_blocks BIGINT, n_blocks_kept BIGINT"
    return with_struct_fields(
        pages,
        apply_text_kernel(
            partial(_extract_batch, extractor=extractor), schema_ddl, html_column
        ),
    )


def decode(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return the node mask with the highest total score, keeping an element if and only if a child is kept.

    A high-scoring paragraph in a low-scoring sidebar is therefore dropped unless it outweighs the negative scores
    of its ancestors, and a kept element always retains some of its text.
    """
    parents = forest.parent.tolist()
    has_text = forest.below(forest.chars) > 0
    subtree_score = scores.tolist()
    child_gain = [0.0] * len(parents)
    best_child = forest.index.tolist()
    best_child_score = [-np.inf] * len(parents)
    for node in np.flatnonzero(has_text)[::-1].tolist():
        if best_child[node] != node:
            subtree_score[node] += child_gain[node] or best_child_score[node]
        if (parent := parents[node]) != node:
            child_gain[parent] += max(subtree_score[node], 0.0)
            if subtree_score[node] >= best_child_score[parent]:
                best_child[parent], best_child_score[parent] = node, subtree_score[node]
    is_best_child = (np.array(best_child)[forest.parent] == forest.index) & (
        forest.depth > 0
    )
    return (
        forest.above(~(has_text & ((np.array(subtree_score) > 0) | is_best_child))) == 0
    )


def _model_to_extractor(
    spark: SparkSession, model: GBTClassificationModel
) -> Extractor:
    """Save the model and build an `Extractor` from its Parquet data, which numbers each tree's nodes from the root."""
    model_path = scratch_folder(spark, "extractor")
    model.save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr(
            "treeID AS tree", "nodeData.*", "nodeData.split.featureIndex AS feature"
        )
        .selectExpr("*", "get(split.leftCategoriesOrThreshold, 0) AS threshold")
        .select(
            "tree",
            "id",
            "prediction",
            "feature",
            "threshold",
            "leftChild",
            "rightChild",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    tree_id, node_id, prediction, feature, threshold, *children = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    children = np.stack(
        [roots[tree_id] + np.where(child < 0, node_id, child) for child in children],
        axis=1,
    )
    weighted_prediction = prediction * np.array(model.treeWeights)[tree_id]
    return Extractor(
        roots,
        feature.clip(0),
        threshold,
        children,
        weighted_prediction,
        model.getMaxDepth(),
    )


def _extract_batch(pages: pa.Array, extractor: Extractor) -> Fields:
    forest = DomForest(pages.to_pylist())
    is_block = forest.is_kind("text")
    is_main_text = is_block & decode(forest, extractor.score(node_features(forest)))
    main_blocks = RaggedArray(
        np.flatnonzero(is_main_text), forest.below(is_main_text)[forest.roots]
    )
    texts = [
        "\n".join(map(forest.texts.__getitem__, block_ids.tolist()))
        for block_ids in main_blocks.lists()
    ]
    return {
        "text": texts,
        "n_chars": list(map(len, texts)),
        "n_blocks": forest.below(is_block)[forest.roots],
        "n_blocks_kept": main_blocks.counts,
    }


def _build_training_examples(pages: pa.Array, main_texts: pa.Array) -> Fields:
    forest = DomForest(pages.to_pylist())
    main_lines = [set(text.split("\n")) for text in main_texts.to_pylist()]
    is_main_text = np.array(
        [
            bool(text) and text in main_lines[page]
            for text, page in zip(forest.texts, forest.page)
        ]
    )
    has_text = forest.below(forest.chars) > 0
    features = node_features(forest)[has_text]
    nodes = {
        "features": RaggedArray(
            features.ravel(), np.full(len(features), features.shape[1])
        ).to_arrow(),
        "label": (forest.below(is_main_text)[has_text] > 0).astype(float),
    }
    return {
        "nodes": to_list_array(
            pa.record_batch(nodes).to_struct_array(),
            forest.below(has_text)[forest.roots],
        )
    }
