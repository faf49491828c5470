"""Save and load cluster models. Models are small, so each is stored as a single JSON file."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from epilake.operators.kmeans import ClusterModel
from epilake.operators.scaling import Scaling
from epilake.sources import files

_MODEL_FILE = "model.json"


def save_model(spark: SparkSession, model: ClusterModel, folder: str) -> None:
    """Save the scaling parameters and centroids. Never overwrites: use a new folder per model."""
    files.create_json(spark, f"{folder}/{_MODEL_FILE}", asdict(model))


def load_model(spark: SparkSession, folder: str) -> ClusterModel:
    """Load the model saved in ``folder``, with no loss of precision."""
    model_dict = files.read_json(spark, f"{folder}/{_MODEL_FILE}")
    scaling = model_dict["scaling"]
    return ClusterModel(
        Scaling(
            tuple(scaling["features"]),
            tuple(scaling["deviations"]),
            scaling["rows"],
            scaling["points"],
        ),
        tuple(map(tuple, model_dict["centres"])),
    )
