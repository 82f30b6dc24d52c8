"""Risk profiles: symbols clustered by move size, anomaly rate and volume."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.moves import clamp, is_anomaly
from tickwright.functions.numeric import PCT_UNITS, to_pct_units
from tickwright.operators.history import deduplicate_ticks

FEATURES = ("mean_move", "anomaly_share", "log_volume")
NUM_PROFILES = 5
MIN_MOVES = 20
# k-means converges to a local optimum; the best of several restarts is usually near the global one.
NUM_STARTS = 8


def build_features(tick_writes: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each symbol with at least `MIN_MOVES` moves."""
    move_size = to_pct_units(clamp(F.abs("pct_change")))
    return (
        deduplicate_ticks(tick_writes)
        .filter(F.col("pct_change").isNotNull())
        .groupBy("symbol")
        .agg(
            (F.avg(move_size) / PCT_UNITS).alias("mean_move"),
            F.avg(is_anomaly().cast("double")).alias("anomaly_share"),
            F.log1p(F.avg(F.greatest("volume", F.lit(0)))).alias("log_volume"),
            F.count("*").alias("moves"),
        )
        .filter(F.col("moves") >= MIN_MOVES)
        .drop("moves")
    )


@dataclass(frozen=True)
class RiskProfiles:
    """Feature scaling parameters and cluster centres, with centres in ascending mean move order."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(
        cls, features_df: DataFrame, num_profiles: int = NUM_PROFILES
    ) -> RiskProfiles:
        """Standardise the per-symbol features and cluster them with k-means."""
        count, means, stddevs = features_df.agg(
            F.count("*"),
            F.array(*map(F.avg, FEATURES)),
            F.array(*map(F.stddev_pop, FEATURES)),
        ).first()
        if not count:
            zeros = (0.0,) * len(FEATURES)
            return cls(zeros, zeros, (zeros,))

        scaler = cls(tuple(means), tuple(stddevs), ())
        feature_vector = array_to_vector(F.array(*scaler._standardised()))
        scaled_df = features_df.select(feature_vector.alias("features"))
        estimators = [
            KMeans(k=num_profiles, seed=seed, maxIter=30, tol=0.01)
            for seed in range(NUM_STARTS)
        ]
        fit = inheritable_thread_target(features_df.sparkSession)(
            lambda kmeans: kmeans.fit(scaled_df)
        )
        with ThreadPoolExecutor(NUM_STARTS) as pool:
            models = list(pool.map(fit, estimators))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = sorted(
            tuple(centre.tolist()) for centre in best_model.clusterCenters()
        )
        return cls(scaler.means, scaler.deviations, tuple(centres))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add `cluster_no`, the index of the nearest cluster centre."""
        point = self._standardised()
        squared_distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        nearest_index = (
            F.array_position(squared_distances, F.array_min(squared_distances)) - 1
        )
        return features_df.withColumn("cluster_no", nearest_index.cast("int"))

    def scaling_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its mean and population standard deviation."""
        rows = list(zip(FEATURES, self.means, self.deviations))
        return spark.createDataFrame(
            rows, "feature string, mean double, deviation double"
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its centre in standardised units."""
        rows = [(cluster_no, *centre) for cluster_no, centre in enumerate(self.centres)]
        feature_schema = ", ".join(f"{name} double" for name in FEATURES)
        return spark.createDataFrame(rows, f"cluster_no int, {feature_schema}")

    def _standardised(self) -> list[Column]:
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]
