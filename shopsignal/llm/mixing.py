"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Sampling rates minimize the relative entropy to the original corpus, subject to two constraints:
each source meets its target word count, and the word-weighted means of selected features (by
default, log document length) are preserved. Rates have the form
``min(max_copies, exp(level[source] + slopes @ x))``. The per-source intercepts (``level``) and the
slopes are fitted by Newton's method on the convex dual, with one Spark aggregation per iteration.

Each rate is stochastically rounded to a copy count using a hash of the document ID. A few hundred
documents per source, the *balancers*, are then re-rounded to offset the resulting word count error.
A document's copy count depends only on its own row and two small tables, so the text itself is
resampled without a shuffle.

Document size is measured in words; null or empty texts have size 0 and are never sampled. A null
source is treated as a regular source. Rows with a null ID are dropped and the rest are deduplicated
by ID. Other columns are not read, empty input gives empty output, and results are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import deduplicate_by_id, sanitize_text
from shopsignal.llm.runtime import apply_text_udf, store
from shopsignal.llm.text import WordSpans

WeightFunction = Callable[[list[str | None]], Sequence[float]]

# One row per source is collected and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 1_000_000

# L2 penalty on the slopes. Keeps them finite when the features cannot be balanced exactly.
RIDGE = 0.01
TOLERANCE = 1e-6
MAX_NEWTON_PASSES = 200

# Approximate number of balancers sampled uniformly per source. Up to as many again are sampled
# in proportion to document size.
BALANCERS = 256

# Maximum number of rounding overrides to broadcast, at 16 bytes each.
MAX_BROADCAST_OVERRULED = 1_000_000


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign the weights round-robin to the sources, which are sorted by code point, nulls last."""
    return lambda sources: [weight for weight, _ in zip(cycle(weights), sources)]


def weights_by_source(weights: Mapping[str | None, float]) -> WeightFunction:
    """Look up weights by source name, defaulting to 0 for unlisted sources."""
    return lambda sources: [weights.get(source, 0.0) for source in sources]


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 2,
    balance: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, rate, copies`` for each document.

    ``budget`` is the total target word count as a multiple of the corpus word count. ``balance``
    lists numeric features whose means should be preserved in addition to log length. Null feature
    values are imputed with the mean.
    """
    model = _MixModel(deduplicate_by_id(docs), weigh, budget, max_copies, balance)
    columns = ["doc_id", "source", "size", "source_size", "target", "rate", "copies"]
    return model.with_copies(model.sized).select(*columns)


def mix_documents(
    docs: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 2,
    balance: Sequence[Column] = (),
) -> DataFrame:
    """Repeat each document by its ``plan_mix`` copy count, preserving all columns.

    Word counts are computed twice, which is cheaper than shuffling the text to join it to a plan.
    """
    docs = deduplicate_by_id(docs)
    model = _MixModel(docs, weigh, budget, max_copies, balance)
    planned_df = model.with_copies(
        _compute_features(docs, balance, F.struct("*").alias("row"))
    )
    return planned_df.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Split ``total`` by weight, capping each share at its limit and redistributing the excess."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        weight_sum = weights[~is_capped].sum() or 1.0
        shares = np.where(
            is_capped, limits, (total - limits[is_capped].sum()) * weights / weight_sum
        )
        if not (shares > limits).any():
            return shares
        is_capped |= shares > limits


def _compute_features(
    docs: DataFrame, balance: Sequence[Column], *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``source``, ``size`` and the feature array ``x`` (log length first)."""
    size = apply_text_udf(
        lambda texts: pa.array(WordSpans(texts).counts), sanitize_text(), "long"
    )
    features = F.array(*(feature.cast("double") for feature in balance)).cast(
        "array<double>"
    )
    return docs.select(
        "doc_id",
        F.col("source").cast("string"),
        size.alias("size"),
        features.alias("x"),
        *extra_cols,
    ).withColumn("x", F.array_prepend("x", F.log1p("size")))


class _MixModel:
    """Sampling rates and rounding overrides fitted to a corpus."""

    def __init__(
        self,
        docs: DataFrame,
        weigh: WeightFunction,
        budget: float,
        max_copies: int,
        balance: Sequence[Column],
    ):
        self.sized = store(_compute_features(docs, balance))
        totals = (
            self.sized.groupBy("source")
            .agg(F.sum("size"))
            .orderBy(F.asc_nulls_last("source"))
        )
        names, sizes = totals.limit(MAX_SOURCES + 1).toArrow().columns
        if len(names) > MAX_SOURCES:
            raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
        sizes = sizes.to_numpy()
        weights = np.array(weigh(names.to_pylist()), float)
        targets = allocate_by_weight(
            budget * sizes.sum(), weights, max_copies * sizes.astype(float)
        )
        self.dual = _DualProblem(
            self.sized, 1 + len(balance), names, sizes, targets, max_copies
        )
        self.point = self.dual.solve()
        self.overruled = store(_compute_rounding_overrides(self._drawn(self.sized)))
        if self.overruled.count() <= MAX_BROADCAST_OVERRULED:
            self.overruled = F.broadcast(self.overruled)

    def with_copies(self, features_df: DataFrame) -> DataFrame:
        rounded_df = self._drawn(features_df).join(self.overruled, "doc_id", "left")
        return rounded_df.withColumn("copies", F.coalesce("copies", "drawn"))

    def _drawn(self, features_df: DataFrame) -> DataFrame:
        """Add the sampling ``rate``, a uniform ``draw`` and the rounded copy count ``drawn``."""
        rate, rate_floor = F.col("rate"), F.floor("rate")
        copies = rate_floor + (F.col("draw") < rate - rate_floor).cast("long")
        return (
            self.dual.rated(features_df, self.point)
            # Round off noise from Spark's summation order so that it cannot affect copy counts.
            .withColumn("rate", F.round(rate, 6))
            .withColumn("draw", _deterministic_uniform("draw"))
            .withColumn("drawn", F.when(F.col("size") > 0, copies).otherwise(0))
        )


class _DualProblem:
    """The entropy balancing dual. Its parameters are the per-source intercepts, then the slopes."""

    def __init__(
        self,
        features_df: DataFrame,
        num_features: int,
        names: pa.ChunkedArray,
        sizes: np.ndarray,
        targets: np.ndarray,
        max_copies: int,
    ):
        self.sized, self.cap = features_df, max_copies
        self.names = names
        self.sizes = sizes
        self.targets = targets
        self.features = _standardize_features(features_df, num_features)
        self.ridge = RIDGE * max(targets.sum(), 1.0)
        # Rates are fixed for sources whose target is zero or already at the copy limit.
        self.is_free = (targets > 0) & (targets < max_copies * sizes * (1 - TOLERANCE))

    def solve(self) -> np.ndarray:
        count = len(self.sizes)
        params = np.zeros(count + len(self.features))
        params[:count][self.is_free] = np.log(
            self.targets[self.is_free] / self.sizes[self.is_free]
        )
        best_objective = np.inf
        step = np.zeros_like(params)
        for _ in range(MAX_NEWTON_PASSES):
            objective, error, next_step = self._newton_step(params + step)
            if error < TOLERANCE:
                return params + step
            if objective > best_objective + 1e-12 * abs(best_objective):
                step /= 2
            else:
                params, best_objective = params + step, objective
                step = next_step / max(1.0, np.abs(next_step).max())
        raise RuntimeError(f"the mix did not converge in {MAX_NEWTON_PASSES} passes")

    def rated(self, features_df: DataFrame, params: np.ndarray) -> DataFrame:
        intercepts, slopes = np.split(params, [len(self.sizes)])
        fixed_rates = pa.array(
            np.where(self.targets > 0, float(self.cap), 0.0), mask=self.is_free
        )
        sources = pa.table(
            [self.names, self.sizes, self.targets, intercepts, fixed_rates],
            ["name", "source_size", "target", "level", "fixed"],
        )
        sources = F.broadcast(self.sized.sparkSession.createDataFrame(sources))
        log_rate = sum(
            (x * float(slope) for x, slope in zip(self.features, slopes)),
            F.col("level"),
        )
        return (
            features_df.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .drop("name")
            .withColumn("tilt", log_rate)
            .withColumn(
                "rate", F.coalesce("fixed", F.least(F.exp("tilt"), F.lit(self.cap)))
            )
        )

    def _newton_step(self, params: np.ndarray) -> tuple[float, float, np.ndarray]:
        """Return the dual objective, maximum relative constraint violation and Newton step."""
        if not self.is_free.any():
            return 0.0, 0.0, np.zeros_like(params)
        intercepts, slopes = np.split(params, [len(self.sizes)])
        terms = [F.lit(1.0), *self.features]
        expected_words = F.col("size") * F.col("rate")
        log_rate = F.col("tilt")
        log_excess = F.greatest(log_rate - float(np.log(self.cap)), F.lit(0.0))
        potential = expected_words * F.when(
            F.isnull("fixed"), 1 + log_excess
        ).otherwise(log_rate)
        curvature = F.when(
            F.isnull("fixed") & (log_excess == 0), expected_words
        ).otherwise(0.0)
        sums = [potential, *(expected_words * x for x in terms)]
        sums += [curvature * x * y for x in terms for y in terms]
        by_source = self.rated(self.sized, params).groupBy("source")
        table = by_source.agg(F.array(*map(F.sum, sums))).toArrow()
        sums = np.stack(table.sort_by("source").column(1).to_numpy())
        first_moments = sums[:, 1 : 1 + len(terms)]
        second_moments = sums[:, 1 + len(terms) :].reshape(-1, len(terms), len(terms))

        objective = (
            sums[:, 0].sum()
            - intercepts @ self.targets
            + self.ridge * slopes @ slopes / 2
        )
        intercept_grad = np.where(self.is_free, first_moments[:, 0] - self.targets, 0.0)
        slope_grad = first_moments[:, 1:].sum(axis=0) + self.ridge * slopes
        error = max(
            np.abs(intercept_grad / np.maximum(self.targets, 1)).max(),
            np.abs(slope_grad).max() / self.targets.sum(),
        )
        # The Hessian's intercept block is diagonal, so only its Schur complement needs solving.
        diagonal = np.maximum(
            second_moments[:, 0, 0], 1e-6 * np.maximum(self.targets, 1)
        )
        cross_terms = second_moments[:, 0, 1:]
        scaled = cross_terms / diagonal[:, None]
        schur_complement = (
            second_moments[:, 1:, 1:].sum(axis=0) - cross_terms.T @ scaled
        )
        schur_complement += self.ridge * np.eye(len(slopes))
        slope_step = np.linalg.solve(
            schur_complement, scaled.T @ intercept_grad - slope_grad
        )
        intercept_step = -intercept_grad / diagonal - scaled @ slope_step
        return objective, error, np.concatenate([intercept_step, slope_step])


def _standardize_features(features_df: DataFrame, count: int) -> list[Column]:
    """Return the features standardized to a word-weighted mean of 0 and variance of 1."""
    features = [F.nanvl(F.col("x")[i], F.lit(None)) for i in range(count)]

    def weighted_mean(x: Column) -> Column:
        weight = F.when(x.isNotNull(), F.col("size"))
        return F.zeroifnull(F.try_divide(F.sum(weight * x), F.sum(weight)))

    moments = features_df.agg(
        *(F.array(weighted_mean(x), weighted_mean(x * x)) for x in features)
    ).first()
    return [
        F.zeroifnull((x - mean) / max(mean_square - mean**2, 1e-9) ** 0.5)
        for x, (mean, mean_square) in zip(features, moments)
    ]


def _deterministic_uniform(salt: str) -> Column:
    """Hash the document ID and ``salt`` to a uniform value between 0 and 1."""
    return F.xxhash64("doc_id", F.lit(salt)) / 2.0**64 + 0.5


def _compute_rounding_overrides(rounded_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, copies)`` for balancers whose corrected copy count differs from ``drawn``.

    Any document that makes up a large fraction of its source is a balancer. As a result, either the
    balancers can offset the other documents' rounding error, or it is a tiny fraction of the source.
    """
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    fractional_df = rounded_df.filter(
        (F.col("size") > 0) & (F.col("rate") != F.floor("rate"))
    )
    totals = fractional_df.groupBy(F.col("source").alias("name")).agg(
        F.count("*").alias("documents"), F.sum("size").alias("words")
    )
    fractional_df = fractional_df.join(F.broadcast(totals), join_condition).drop("name")
    sampling_weight = 1 / F.col("documents") + F.col("size") / F.col("words")
    is_balancer = _deterministic_uniform("balancer") < BALANCERS * sampling_weight
    # Use decimals so that the sum does not depend on aggregation order.
    error = (F.col("rate").cast("decimal(16, 6)") - F.col("drawn").cast("int")) * F.col(
        "size"
    )
    residuals = fractional_df.groupBy(F.col("source").alias("name")).agg(
        F.sum(F.when(~is_balancer, error).otherwise(0)).cast("double").alias("owed")
    )

    def correct_rounding(balancers: pa.Table) -> pa.Table:
        balancers = balancers.sort_by([("size", "descending"), ("draw", "ascending")])
        columns = (balancers[name].to_numpy() for name in ("size", "rate", "draw"))
        copies = round_to_copies(*columns, owed=balancers["owed"][0].as_py())
        corrected = balancers.select(["doc_id"]).append_column(
            "copies", pa.array(copies)
        )
        return corrected.filter(copies != balancers["drawn"].to_numpy())

    return (
        fractional_df.filter(is_balancer)
        .join(F.broadcast(residuals), join_condition)
        .select("doc_id", "source", "size", "rate", "draw", "drawn", "owed")
        .groupBy("source")
        .applyInArrow(
            correct_rounding,
            rounded_df.select("doc_id", F.col("drawn").alias("copies")).schema,
        )
    )


def round_to_copies(
    sizes: np.ndarray, rates: np.ndarray, draws: np.ndarray, owed: float = 0.0
) -> np.ndarray:
    """Round rates to copy counts, keeping total words close to the expected total plus ``owed``.

    Documents must be sorted by size, descending. Each rate is rounded using its random draw and the
    error is carried forward to the shorter documents. The draw is overridden if rounding the other
    way leaves less error that the remaining documents cannot offset.
    """
    copies = np.floor(rates).astype(np.int64)
    fractional_words = (rates - copies) * sizes
    words_needed = fractional_words.sum() + owed
    words_available = sizes[fractional_words > 0].sum()
    for i in np.flatnonzero(fractional_words > 0):
        size = sizes[i]
        owed += fractional_words[i]
        words_available -= size
        overshoot = max(size - words_needed, 0)
        shortfall = max(words_needed - words_available, 0)
        if overshoot < shortfall or (overshoot == shortfall and owed > draws[i] * size):
            copies[i] += 1
            words_needed -= size
            owed -= size
    return np.where(sizes > 0, copies, 0)
