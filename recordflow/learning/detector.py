"""Classify users as synthetic or fetched when the fallback lists are unknown.

Synthetic users are generated from short lists of values. The detector builds a feature vocabulary
from labelled synthetic users, then learns the feature weights with logistic regression.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.common import nested_literal, evaluate_once
from recordflow.schemas import DOUBLE, INT, struct_of
from recordflow.workspace import materialize, drop_materialized, create_local_df

_WEIGHTS_SCHEMA = struct_of(slot=INT, weight=DOUBLE)

# Size of the hashed feature space. Hashing bounds the model size without dropping any feature.
NUM_FEATURES = 2**24

# Index of the bias feature added to every user. Its weight is the intercept.
_BIAS_INDEX = NUM_FEATURES


@dataclass(frozen=True)
class SyntheticDetector:
    """Logistic model with a log-odds weight for each feature index seen in synthetic users."""

    weights: dict[int, float]

    @classmethod
    def fit(cls, labelled_users: DataFrame) -> "SyntheticDetector":
        """Train on the nine user columns and ``is_synthetic``, using all rows and features.

        Users with the same feature vector and label are aggregated into one weighted example, so
        the optimiser iterates over a small table regardless of the number of users.
        """
        label = F.col("is_synthetic").cast("double").alias("label")
        examples = labelled_users.select(
            _feature_indices().alias("slots"), label, F.lit(1.0).alias("weight")
        )
        # One low-weight example per class keeps the fit well defined when a class is absent.
        prior = labelled_users.sparkSession.range(2, numPartitions=1).select(
            F.array(F.lit(_BIAS_INDEX)), F.col("id").cast("double"), F.lit(0.01)
        )
        examples = examples.union(prior).withColumn(
            "slots", F.col("slots").cast("array<string>")
        )
        vectorizer = CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=NUM_FEATURES + 1
        )
        vectorizer = vectorizer.fit(examples.where(F.col("label") == 1))
        aggregated = vectorizer.transform(examples).groupBy("features", "label")
        aggregated = materialize(
            aggregated.agg(F.sum("weight").alias("weight")), "examples"
        )
        model = LogisticRegression(weightCol="weight", maxIter=40, regParam=1e-6).fit(
            aggregated
        )
        drop_materialized(aggregated)
        weights = dict(
            zip(map(int, vectorizer.vocabulary), model.coefficients.toArray().tolist())
        )
        return cls({**weights, _BIAS_INDEX: weights[_BIAS_INDEX] + model.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SyntheticDetector":
        return cls(dict(spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        create_local_df(spark, list(self.weights.items()), _WEIGHTS_SCHEMA).coalesce(
            1
        ).write.parquet(path)

    def score(self, users: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being synthetic, and ``predicted``."""
        # Spark map lookups are linear scans, so bucket the weights into many small maps.
        buckets = [{} for _ in range(len(self.weights) // 8 + 1)]
        for index, weight in self.weights.items():
            buckets[index % len(buckets)][index] = weight
        weight_lookup = nested_literal(buckets, "array<map<string, double>>")

        def add_weight(acc: Column, index: Column) -> Column:
            return acc + F.zeroifnull(
                weight_lookup[index % len(buckets)][index.cast("string")]
            )

        log_odds = F.aggregate(_feature_indices(), F.lit(0.0), add_weight)
        scored = users.withColumn("score", evaluate_once(1 / (1 + F.exp(-log_odds))))
        return scored.withColumn("predicted", F.col("score") >= 0.5)


def _feature_indices() -> Column:
    indices = F.transform(
        _pieces(), lambda token: F.pmod(F.xxhash64(token), NUM_FEATURES).cast("int")
    )
    return F.array_append(indices, _BIAS_INDEX)


def _pieces() -> Column:
    """Extract a user's ``tag=value`` feature tokens, reducing random numbers to their length."""
    features = {
        "given": F.concat("gender", F.lit(" "), F.substring_index("name", " ", 2)),
        "family": F.substring_index("name", " ", -1),
        "house": F.length(F.substring_index("address", ", ", 1)),
        "street": F.substring_index("address", ", ", -1),
        "mailbox": F.regexp_extract("email", r"^[^.@]*", 0),
        "mail_ending": F.regexp_extract(
            F.translate("email", "012345678", "9" * 9), r"9*@.*", 0
        ),
        **{
            name: F.col(name)
            for name in ("city", "nation", "zip", "latitude", "longitude")
        },
    }
    tokens = (
        F.concat(F.lit(f"{tag}="), value.cast("string"))
        for tag, value in features.items()
    )
    return F.array_compact(F.array(*tokens))
