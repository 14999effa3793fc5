"""Grown trees as MLlib's models, by way of its saved format, to be scored and saved like any."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from garoa.models.binned_trees import Tree
from garoa.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from garoa.session import ensure_checkpoint_dir, create_small_df
from garoa.sources import storage

_SPLIT_SCHEMA = build_schema(
    featureIndex=INT, leftCategoriesOrThreshold=ArrayType(DOUBLE), numCategories=INT
)
_NODE_SCHEMA = build_schema(
    build_schema(
        id=INT, prediction=DOUBLE, impurity=DOUBLE, impurityStats=ArrayType(DOUBLE)
    ),
    build_schema(
        rawCount=LONG, gain=DOUBLE, leftChild=INT, rightChild=INT, split=_SPLIT_SCHEMA
    ),
)
_MODEL_TYPES = {
    RandomForestClassificationModel: (
        "gini",
        "classification.DecisionTreeClassificationModel",
    ),
    GBTClassificationModel: ("variance", "regression.DecisionTreeRegressionModel"),
}


def to_mllib_model(
    spark: SparkSession,
    kind: type,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    settings: Mapping,
) -> RandomForestClassificationModel | GBTClassificationModel:
    """The model of this ``kind`` that has these trees, with thresholds in place of bins."""
    impurity, tree_class = _MODEL_TYPES[kind]

    def metadata(name: str, params: Mapping, **more: int) -> str:
        about = {"class": f"org.apache.spark.ml.{name}", "uid": name.rpartition(".")[2]}
        version = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            about | version | more | {"paramMap": params, "defaultParamMap": {}}
        )

    sizes = {"numFeatures": len(edges), "numClasses": 2, "numTrees": len(trees)}
    model = metadata(
        f"classification.{kind.__name__}", {**settings, "impurity": impurity}, **sizes
    )
    listed = [
        (at, metadata(tree_class, {}), float(tree.weight))
        for at, tree in enumerate(trees)
    ]
    nodes = [
        (at, node)
        for at, tree in enumerate(trees)
        for node in _iter_node_records(tree, edges, impurity)
    ]
    tables = {
        "treesMetadata": (
            listed,
            build_schema(treeID=INT, metadata=TEXT, weights=DOUBLE),
        ),
        "data": (nodes, build_schema(treeID=INT, nodeData=_NODE_SCHEMA)),
    }
    with storage.scratch_folder(spark, ensure_checkpoint_dir(spark)) as folder:
        storage.write_text(spark, f"{folder}/metadata/part-00000", model)
        for name, (rows, schema) in tables.items():
            create_small_df(spark, rows, schema).coalesce(1).write.parquet(
                f"{folder}/{name}"
            )
        return kind.load(folder)


def _iter_node_records(
    tree: Tree, edges: Sequence[np.ndarray], impurity: str
) -> Iterator[dict]:
    places = [(0, 0)]
    for number, (depth, at) in enumerate(places):
        rows = int(tree.rows[depth][at])
        total = float(tree.totals[depth][at])
        mean = total / max(rows, 1)
        if impurity == "gini":
            values = (float(mean > 0.5), 2 * mean * (1 - mean), [rows - total, total])
            scale = 2
        else:
            # Choosing a split takes no sum of squares, so a node's own variance is not known.
            values = (mean, math.nan, [float(rows), total, math.nan])
            scale = 1
        links, split = (-1.0, -1, -1), (-1, [], -1)
        if depth < len(tree.levels) and tree.levels[depth].feature[at] >= 0:
            feature, cut, gain = (each[at].item() for each in tree.levels[depth])
            links = scale * gain, len(places), len(places) + 1
            split = feature, [float(edges[feature][cut])], -1
            places += [(depth + 1, 2 * at), (depth + 1, 2 * at + 1)]
        split = dict(zip(_SPLIT_SCHEMA.names, split))
        yield dict(zip(_NODE_SCHEMA.names, (number, *values, rows, *links, split)))
