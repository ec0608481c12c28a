"""Model persistence: import externally trained models from tables, and save and load models for later scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.sql import extend, quoted, total
from afterflight.models.base import PREDICTION_COL, Model
from afterflight.models.kernels import KernelModel
from afterflight.models.linear import LinearModel
from afterflight.models.neighbors import KNeighborsModel, KNeighbors
from afterflight.models.trees import LEAF, Tree, TreeEnsemble, validate_ensemble_size
from afterflight.operators.encoding import CODE_SUFFIX, Encoding
from afterflight.plans.staging import collect_at_most
from afterflight.sources.folders import read_json, write_json

INTERCEPT = "intercept"


def linear_model_from_table(
    weights_df: DataFrame, features: Sequence[str]
) -> LinearModel:
    """Build a linear model from a table with one (``term``, ``weight``) row for the intercept and each feature."""
    weights = dict(
        collect_at_most(
            weights_df.select("term", "weight"),
            len(features) + 1,
            "terms of a linear model",
        )
    )
    return LinearModel(
        tuple(features), weights[INTERCEPT], tuple(weights[name] for name in features)
    )


def trees_from_table(trees_df: DataFrame, features: Sequence[str]) -> list[Tree]:
    """Collect a table with one (``tree_id``, ``nodes``) row per tree, after checking that it fits in memory."""
    validate_ensemble_size(trees_df.selectExpr(total("size(nodes)")).first()[0])
    return [
        _tree_from_nodes(nodes.values, features)
        for nodes in trees_df.toArrow().sort_by("tree_id")["nodes"]
    ]


def ensemble_from_table(trees_df: DataFrame, features: Sequence[str]) -> TreeEnsemble:
    """Build an additive ensemble from a table of trees."""
    return TreeEnsemble(tuple(features), trees_from_table(trees_df, features))


def _tree_from_nodes(nodes: pa.StructArray, features: Sequence[str]) -> Tree:
    def read_field(name: str) -> np.ndarray:
        return (
            nodes.field(name).fill_null(0).to_numpy()
            if name in nodes.type.names
            else np.zeros(len(nodes))
        )

    feature = np.array(
        [
            LEAF if name is None else features.index(name)
            for name in nodes.field("feature").to_pylist()
        ]
    )
    children = [
        np.where(feature == LEAF, np.arange(len(nodes)), read_field(side))
        for side in ("left_node", "right_node")
    ]
    cover = read_field("cover").astype(float)
    return Tree(
        feature,
        read_field("threshold"),
        np.column_stack(children),
        read_field("leaf_value"),
        cover,
        read_field("gain"),
    )


def trees_to_table(spark: SparkSession, ensemble: TreeEnsemble) -> DataFrame:
    """Convert an ensemble's trees to a DataFrame with the schema that ``trees_from_table`` expects."""
    feature_names = np.array(ensemble.features)
    node_arrays = []
    for tree in ensemble.trees:
        is_leaf = tree.feature == LEAF
        fields = {
            "node": pa.array(np.arange(len(tree)), pa.int32()),
            "feature": pa.array(feature_names[tree.feature], pa.string(), mask=is_leaf),
            "threshold": pa.array(tree.threshold, mask=is_leaf),
            "left_node": pa.array(tree.children[:, 0].astype(np.int32), mask=is_leaf),
            "right_node": pa.array(tree.children[:, 1].astype(np.int32), mask=is_leaf),
            "leaf_value": pa.array(tree.value, mask=~is_leaf),
            "cover": pa.array(tree.cover),
            "gain": pa.array(tree.gain),
        }
        node_arrays.append(
            pa.ListArray.from_arrays(
                [0, len(tree)], pa.record_batch(fields).to_struct_array()
            )
        )
    return spark.createDataFrame(
        pa.table(
            {
                "tree_id": np.arange(len(node_arrays)),
                "nodes": pa.concat_arrays(node_arrays),
            }
        )
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new directory, using only JSON and Parquet."""
    if isinstance(model, LinearModel):
        metadata = {
            "kind": "linear",
            "intercept": model.intercept,
            "coefficients": model.coefficients,
        }
    elif isinstance(model, KernelModel):
        metadata = {"kind": "kernel", **asdict(model)}
    elif isinstance(model, TreeEnsemble):
        trees_to_table(spark, model).write.parquet(f"{path}/trees")
        metadata = {"kind": "trees", "base": model.base, "votes": model.votes}
    elif isinstance(model, KNeighborsModel):
        model.known.write.parquet(f"{path}/known")
        metadata = {
            "kind": "neighbors",
            "target": model.target,
            "recipe": asdict(model.recipe),
        }
    else:
        raise TypeError(f"A {type(model).__name__} cannot be saved")
    write_json(spark, f"{path}/model.json", {"features": model.features, **metadata})


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    metadata = read_json(spark, f"{path}/model.json")
    features = tuple(metadata["features"])
    if metadata["kind"] == "linear":
        return LinearModel(
            features, metadata["intercept"], tuple(metadata["coefficients"])
        )
    if metadata["kind"] == "kernel":
        return KernelModel(
            features,
            metadata["gamma"],
            metadata["landmarks"],
            metadata["intercept"],
            metadata["weights"],
        )
    if metadata["kind"] == "trees":
        trees = trees_from_table(spark.read.parquet(f"{path}/trees"), features)
        return TreeEnsemble(features, trees, metadata["base"], metadata["votes"])
    return KNeighborsModel(
        features,
        metadata["target"],
        spark.read.parquet(f"{path}/known"),
        KNeighbors(**metadata["recipe"]),
    )


@dataclass(frozen=True)
class Scorer(Model):
    """Scores raw report rows by encoding their ``features``, adding derived features and applying the wrapped model."""

    features: tuple[str, ...]
    model: Model
    encoding: Encoding | None = None
    derived: Mapping[str, str] = field(default_factory=dict)

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        features_df = extend(
            self.encoding.apply(df, CODE_SUFFIX) if self.encoding else df, self.derived
        )
        return self.model.score(features_df, output_col).selectExpr(
            *map(quoted, dict.fromkeys([*df.columns, output_col]))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, encoding and feature definitions to a new directory."""
        save_model(spark, self.model, path)
        if self.encoding:
            self.encoding.save(f"{path}/encoding")
        metadata = {
            "features": self.features,
            "encoded": self.encoding is not None,
            "derived": self.derived,
        }
        write_json(spark, f"{path}/inputs.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a saved pipeline. The original training data is not required."""
        metadata = read_json(spark, f"{path}/inputs.json")
        encoding = (
            Encoding.load(spark, f"{path}/encoding") if metadata["encoded"] else None
        )
        return cls(
            tuple(metadata["features"]),
            load_model(spark, path),
            encoding,
            metadata["derived"],
        )
