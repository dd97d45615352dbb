"""Predict a user's nation from coordinates alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.geo import has_valid_coordinates
from recordflow.operators.lookup import lookup
from recordflow.schemas import DOUBLE, INT, LONG, TEXT, struct_of
from recordflow.workspace import materialize

# Bins are a quarter of a degree wide, giving about a million worldwide.
_BINS_PER_DEGREE = 4
_BIN_COLUMNS = ("spot_y", "spot_x")

# Cell width of each grid, in bins. The coarsest grid is a single cell covering the globe.
_GRID_WIDTHS = (1, 8, 40, 120, 2000)
_CELL_COLUMNS = ("width", "cell_y", "cell_x")
_MODEL_SCHEMA = struct_of(
    width=INT, cell_y=LONG, cell_x=LONG, confidence=DOUBLE, answer=TEXT
)

# Pseudocount of records from other nations, added when computing a cell's confidence.
_CONFIDENCE_SMOOTHING = 2


@dataclass(frozen=True)
class NationModel:
    """Classifier that stores the most frequent nation in each cell of a multi-resolution grid.

    Prediction uses the highest-confidence cell containing the position: a fine cell near borders,
    where coarse cells are mixed, and a coarse cell where data is sparse. The global cell is the
    fallback.
    """

    cells: DataFrame

    @classmethod
    def fit(cls, users: DataFrame, path: str) -> "NationModel":
        """Train on users with a nation and valid coordinates, and save the model to ``path``."""
        binned_users = (
            users.withColumns(_bin_coordinates())
            .select(*_BIN_COLUMNS, "nation")
            .dropna()
        )
        cells = (
            _explode_grid_cells(binned_users.groupBy(binned_users.columns).count())
            .groupBy(*_CELL_COLUMNS, "nation")
            .agg(F.sum("count").alias("count"))
            .groupBy(*_CELL_COLUMNS)
            .agg(
                (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
                    "confidence"
                ),
                F.min_by("nation", F.struct(-F.col("count"), "nation")).alias("answer"),
            )
        )
        cells.write.parquet(path)
        return cls.load(users.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NationModel":
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    def predict(self, users: DataFrame) -> DataFrame:
        """Add ``predicted_nation``, which is null without valid coordinates or training records.

        Predictions are computed once per non-empty bin, so the user rows are joined only once.
        """
        binned_users = users.withColumns(_bin_coordinates())
        width = F.col("width")
        best_prediction = F.max_by(
            "answer", F.struct(width < _GRID_WIDTHS[-1], "confidence", -width)
        )
        bin_predictions = (
            _explode_grid_cells(binned_users.select(*_BIN_COLUMNS).distinct())
            .join(self.cells, list(_CELL_COLUMNS))
            .groupBy(*_BIN_COLUMNS)
            .agg(best_prediction.alias("predicted_nation"))
        )
        predictions = lookup(
            binned_users, materialize(bin_predictions, "nation-answers"), _BIN_COLUMNS
        )
        return predictions.select(*users.columns, "predicted_nation")

    def fill(self, users: DataFrame) -> DataFrame:
        """Impute missing nations where possible and flag those rows with ``nation_predicted``."""
        is_imputed = F.col("nation").isNull() & F.col("predicted_nation").isNotNull()
        imputed_columns = {
            "nation_predicted": is_imputed,
            "nation": F.coalesce("nation", "predicted_nation"),
        }
        return self.predict(users).withColumns(imputed_columns).drop("predicted_nation")


def _bin_coordinates() -> dict[str, Column]:
    shifted_degrees = F.col("latitude") + 90, F.col("longitude") + 180
    return {
        name: F.when(has_valid_coordinates(), F.floor(value * _BINS_PER_DEGREE))
        for name, value in zip(_BIN_COLUMNS, shifted_degrees)
    }


def _explode_grid_cells(bins: DataFrame) -> DataFrame:
    cell_columns = {f"cell_{axis}": F.expr(f"spot_{axis} div width") for axis in "yx"}
    return bins.withColumn("width", F.explode(F.lit(list(_GRID_WIDTHS)))).withColumns(
        cell_columns
    )
