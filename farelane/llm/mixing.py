"""Corpus mixing to target token shares using iterative proportional fitting (raking).

Targets are marginal distributions over dimensions such as source, language and topic. Raking fits one factor
per dimension value. Using the product of a document's factors as its sampling probability meets all targets
at once, while otherwise changing the corpus distribution as little as possible.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    least,
    lit,
    nullif,
    shiftrightunsigned,
    when,
    xxhash64,
)

from farelane.llm.arrays import Words, sizes_to_segment_ids
from farelane.llm.batches import unique_column_name, with_arrow_columns
from farelane.sources.files import Location
from farelane.sources.scratch import materialize, scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# A cell is an observed combination of dimension values. Up to this many are raked on the driver, which saves
# several Spark jobs per iteration. Larger inputs use distributed joins, with the same result.
_CELLS_IN_MEMORY = 1_000_000
_MAX_SWEEPS, _TOLERANCE = 500, 1e-9
_GAP_TOLERANCE = 1e-6
_KEYWORD_BYTES = 6

# Target token share for each value of each dimension. A None key represents null.
Targets = Mapping[str, Mapping[str | None, float]]


@dataclass(frozen=True)
class Mixture:
    """Fitted factors per dimension: one for each target value, in order, followed by one for all unlisted values."""

    targets: Targets
    log_factors: Mapping[str, list[float]]
    # Maximum absolute difference between a target share and the expected share after sampling.
    gap: float

    def probability(self, **columns: str) -> Column:
        """Return each document's sampling probability. ``columns`` overrides the column name for a dimension."""
        levels = {
            name: _level_index(columns.get(name, name), shares)
            for name, shares in self.targets.items()
        }
        return _sampling_probability(
            [
                get(lit(log_factors), levels[name])
                for name, log_factors in self.log_factors.items()
            ]
        )

    def with_probability(
        self, docs: DataFrame, output: str, /, **columns: str
    ) -> DataFrame:
        """Add each document's sampling probability as the column ``output``."""
        return docs.withColumn(output, self.probability(**columns))


@dataclass(frozen=True)
class TemperedMixture:
    """A lookup table of all cells, with one join key per dimension followed by the sampling probability."""

    dimensions: list[str]
    cells: DataFrame
    gap: float

    def with_probability(
        self, docs: DataFrame, output: str, /, **columns: str
    ) -> DataFrame:
        """Join sampling probabilities to the fitted documents. ``columns`` overrides the column name for a dimension."""
        join_keys = [unique_column_name(docs, key) for key in self.cells.columns[:-1]]
        join_condition = [
            _null_safe_key(columns.get(name, name)) == col(key)
            for name, key in zip(self.dimensions, join_keys)
        ]
        return docs.join(
            self.cells.toDF(*join_keys, output), join_condition, "left"
        ).drop(*join_keys)


def mix(
    docs: DataFrame,
    keep: float,
    targets: Targets | None = None,
    seed: int = 0,
    tokens: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Build a sampling plan that retains the fraction ``keep`` of all tokens and meets the targets.

    Targets may be set for ``source``, ``lang`` and ``topic``; by default all three use temperature sampling.
    ``tokens`` and ``topic`` name existing token count and topic columns. If omitted, they are derived from the text.

    Returns one row per input row with ``doc_id``, the three dimensions, ``n_tokens``, ``probability`` and a
    ``sampled`` flag. Null is treated as a regular value. A null or empty text has no tokens but gets the same
    probability as the rest of its cell. Duplicate rows get the same sampling decision. Other columns are ignored,
    and empty input returns an empty result.

    Documents are never upsampled, so a target may be infeasible. The largest gap between a target and its
    expected share is logged, as a warning if the target is missed.
    """
    profiles, mixture = _profile_and_fit(
        *_profile_documents(docs, tokens, topic), keep, targets, seed
    )
    plan = mixture.with_probability(profiles, "probability")
    return plan.withColumn("sampled", col("draw") < col("probability")).drop("draw")


def sample(
    docs: DataFrame,
    keep: float,
    targets: Targets | None = None,
    seed: int = 0,
    tokens: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Return the full input rows that ``mix`` samples, logging the gap to the targets in the same way.

    Profiles are recomputed from the text, so texts are shuffled only if the cell table is too large to broadcast.
    """
    profiled, tokens, topic = _profile_documents(docs, tokens, topic)
    _, mixture = _profile_and_fit(profiled, tokens, topic, keep, targets, seed)
    probability_col = unique_column_name(docs, "probability")
    plan = mixture.with_probability(profiled, probability_col, topic=topic)
    return plan.filter(draw(seed) < col(probability_col)).drop(
        *plan.columns[len(docs.columns) :]
    )


def draw(seed: int) -> Column:
    """Return a uniform value in [0, 1) per document, hashed from its id and text so retries are deterministic."""
    return shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 11) / 2.0**53


def with_tokens_and_topic(
    docs: DataFrame, num_topics: int = 8, names: tuple[str, str] = ("n_tokens", "topic")
) -> DataFrame:
    """Add each text's word count and a coarse topic, for corpora that lack these columns.

    The topic is a hash bucket of the text's keyword, its most frequent word of at least six bytes. A null
    text has a word count of zero, and a text without a keyword has a null topic.
    """

    def profile_texts(texts: pa.Array) -> list:
        words = Words.of(pc.ascii_lower(texts))
        is_long = words.spelled.sizes > _KEYWORD_BYTES
        doc_word_keys = sizes_to_segment_ids(words.counts) << 32 | (
            words.hashes() >> np.uint64(32)
        ).view(np.int64)
        doc_word_keys, counts = np.unique(doc_word_keys[is_long], return_counts=True)
        top_keywords = np.zeros(len(texts), np.int64)
        np.maximum.at(
            top_keywords, doc_word_keys >> 32, counts << 32 | doc_word_keys & 0xFFFFFFFF
        )
        return [
            words.counts,
            pa.array((top_keywords & 0xFFFF) % num_topics, mask=top_keywords == 0),
        ]

    return with_arrow_columns(
        docs,
        profile_texts,
        [col("text").cast("string")],
        "`{}` bigint, `{}` int".format(*names),
    )


def fit_tempered(
    docs: DataFrame,
    dimensions: list[str],
    keep: float,
    tokens: str = "n_tokens",
    power: float = 0.5,
) -> TemperedMixture:
    """Fit like ``fit``, with temperature-scaled targets proportional to the current shares raised to ``power``.

    Every value gets its own target and factor, regardless of frequency or cardinality. A value with too few
    tokens for its target is kept in full, and the shortfall is redistributed in proportion to the other targets.
    """
    if not dimensions or not 0 < keep <= 1:
        raise ValueError(
            "mixing needs a dimension, and a share to keep above 0 and up to 1"
        )
    level_cols, share_cols, log_factor_cols = _cell_columns(len(dimensions))
    cells = sizes = materialize(
        _aggregate_cells(docs, [_null_safe_key(name) for name in dimensions], tokens)
    )
    tempered_weight = when(F.sum("size") > 0, F.sum("size") ** power).otherwise(0.0)
    keeps = []
    for level_col, share_col in zip(level_cols, share_cols):
        marginals = materialize(
            sizes.groupBy(level_col).agg(
                F.sum("size").alias("tokens"), tempered_weight.alias(share_col)
            )
        )
        cells = cells.join(marginals.drop("tokens"), level_col)
        keeps.append(_solve_allocation_share(marginals, share_col, keep))
    raked, gap = _rake_cells(cells, keeps)
    return TemperedMixture(
        dimensions,
        materialize(
            raked.select(
                *level_cols, _sampling_probability(log_factor_cols).alias("probability")
            )
        ),
        gap,
    )


def fit(
    docs: DataFrame, targets: Targets, keep: float, tokens: str = "n_tokens"
) -> Mixture:
    """Fit raking factors so that sampling the fraction ``keep`` of all tokens meets the targets.

    Values are compared as strings. Unlisted values, including null, split the remaining share in their current
    proportions. The share of a value with no tokens is redistributed to the others. Probabilities are capped
    at 1, so documents are never upsampled; if that makes a target infeasible, ``gap`` reports the deviation.
    Null and negative token counts are treated as zero. If there are no tokens, every probability is ``keep``.
    """
    if not targets or not 0 < keep <= 1:
        raise ValueError(
            "mixing needs a target, and a share to keep above 0 and up to 1"
        )
    if any(
        min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-6
        for shares in targets.values()
    ):
        raise ValueError(
            "the shares of a target must not be negative or add up to more than 1"
        )
    level_cols, share_cols, log_factor_cols = _cell_columns(len(targets))
    target_shares = [
        [*map(float, target.values()), max(0.0, 1.0 - sum(target.values()))]
        for target in targets.values()
    ]
    cells = _aggregate_cells(
        docs, [_level_index(name, target) for name, target in targets.items()], tokens
    )
    for level_col, share_col, level_shares in zip(
        level_cols, share_cols, target_shares
    ):
        cells = cells.withColumn(share_col, get(lit(level_shares), col(level_col)))
    raked, gap = _rake_cells(cells, [keep] * len(targets))

    log_factors = {}
    default_log_factor = math.log(keep) / len(targets)
    for name, level_col, log_factor_col, level_shares in zip(
        targets, level_cols, log_factor_cols, target_shares
    ):
        fitted_by_level = dict(
            raked.select(level_col, log_factor_col).distinct().collect()
        )
        log_factors[name] = [
            fitted_by_level.get(index, default_log_factor)
            for index in range(len(level_shares))
        ]
    return Mixture(targets, log_factors, gap)


def rake(
    levels: list[np.ndarray],
    sizes: np.ndarray,
    shares: list[np.ndarray],
    keep: float | list[float],
    as_logs: bool = False,
) -> tuple[list[np.ndarray], float]:
    """Return the fitted factors and the residual gap, given the cells' ``sizes`` and levels in each dimension.

    ``keep`` may be set per dimension. With infeasible targets, the factors diverge even though the probabilities
    converge. Set ``as_logs`` to return log factors and avoid overflow.
    """

    def compute_marginal(dimension: int, weights: np.ndarray) -> np.ndarray:
        return np.bincount(levels[dimension], weights, len(shares[dimension]))

    def expected_tokens() -> np.ndarray:
        return sizes * np.exp(
            np.minimum(
                sum(
                    log_factor[level] for log_factor, level in zip(log_factors, levels)
                ),
                0,
            )
        )

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / (values.sum() or 1)

    targets = [
        normalize(share * (compute_marginal(dimension, sizes) > 0))
        for dimension, share in enumerate(shares)
    ]
    keeps = np.broadcast_to(keep, len(shares))
    log_factors = [
        np.full(len(share), math.log(fraction) / len(shares))
        for share, fraction in zip(shares, keeps)
    ]
    for _ in range(_MAX_SWEEPS):
        previous_tokens = expected_tokens()
        for dimension, (log_factor, target) in enumerate(zip(log_factors, targets)):
            marginal = compute_marginal(dimension, expected_tokens())
            has_tokens = marginal > 0
            with np.errstate(divide="ignore"):
                log_factor[has_tokens] += np.log(
                    target[has_tokens]
                    * keeps[dimension]
                    * sizes.sum()
                    / marginal[has_tokens]
                )
        if (
            np.abs(expected_tokens() - previous_tokens).sum()
            <= _TOLERANCE * sizes.sum()
        ):
            break
    gaps = [
        np.abs(normalize(compute_marginal(dimension, expected_tokens())) - target)
        for dimension, target in enumerate(targets)
    ]
    return (
        log_factors if as_logs else [np.exp(log_factor) for log_factor in log_factors]
    ), float(np.concatenate(gaps).max(initial=0))


def _solve_allocation_share(marginals: DataFrame, share_col: str, keep: float) -> float:
    """Solve for the token fraction to allocate so that ``keep`` is retained even if some values have too few tokens."""
    total_tokens, total_share = marginals.agg(F.sum("tokens"), F.sum(share_col)).first()
    allocation = keep
    while total_tokens:
        is_capped = (
            col("tokens") / total_tokens < allocation * col(share_col) / total_share
        )
        agg_exprs = F.sum(when(is_capped, col("tokens"))), F.sum(
            when(~is_capped, col(share_col))
        )
        capped_tokens, uncapped_share = marginals.agg(*agg_exprs).first()
        required = (
            (keep - capped_tokens / total_tokens) * total_share / uncapped_share
            if capped_tokens and uncapped_share
            else allocation
        )
        if required <= allocation:
            break
        allocation = required
    return allocation


def _rake_cells(cells: DataFrame, keeps: list[float]) -> tuple[DataFrame, float]:
    """Rake cells given their size, levels and target shares. Return their levels and log factors, and the gap."""
    cells = materialize(cells)
    return (_rake_in_memory if cells.count() <= _CELLS_IN_MEMORY else _rake_by_joins)(
        cells, keeps
    )


def _rake_in_memory(cells: DataFrame, keeps: list[float]) -> tuple[DataFrame, float]:
    level_cols, share_cols, log_factor_cols = _cell_columns(len(keeps))
    table = cells.toArrow().sort_by(
        [(level_col, "ascending") for level_col in level_cols]
    )
    codes = [
        table[level_col].combine_chunks().dictionary_encode().indices.to_numpy()
        for level_col in level_cols
    ]
    target_shares = [
        table[share_col].to_numpy()[np.unique(code, return_index=True)[1]]
        for share_col, code in zip(share_cols, codes)
    ]
    log_factors, gap = rake(
        codes, table["size"].to_numpy(), target_shares, keeps, as_logs=True
    )
    raked = table.select(level_cols)
    for name, log_factor, code in zip(log_factor_cols, log_factors, codes):
        raked = raked.append_column(name, pa.array(log_factor[code]))
    return cells.sparkSession.createDataFrame(raked), gap


def _rake_by_joins(cells: DataFrame, keeps: list[float]) -> tuple[DataFrame, float]:
    """Run a distributed ``rake``: each step aggregates by level and joins back to the cells. Only totals are collected."""
    spark, (level_cols, share_cols, log_factor_cols) = (
        cells.sparkSession,
        _cell_columns(len(keeps)),
    )
    expected_tokens = col("size") * _sampling_probability(log_factor_cols)

    def sum_column(df: DataFrame, column: Column | str) -> float:
        return df.agg(F.sum(column)).first()[0] or 0.0

    def compute_marginal(level_col: str, share_col: str) -> DataFrame:
        return (
            cells.filter("size > 0")
            .groupBy(level_col)
            .agg(
                F.max(share_col).alias("goal"), F.sum(expected_tokens).alias("reached")
            )
        )

    total_tokens = sum_column(cells, "size")
    cells = cells.withColumns(
        {
            log_factor_col: lit(math.log(keep) / len(keeps))
            for log_factor_col, keep in zip(log_factor_cols, keeps)
        }
    )
    for level_col, share_col in zip(level_cols, share_cols):
        cells = cells.withColumn(
            share_col,
            col(share_col)
            / (sum_column(compute_marginal(level_col, share_col), "goal") or 1),
        )

    scratch = Location(spark, scratch_folder(spark, "raking"))
    checkpoint = None
    for _ in range(_MAX_SWEEPS):
        cells = cells.withColumn("before", expected_tokens)
        for level_col, share_col, log_factor_col, keep in zip(
            level_cols, share_cols, log_factor_cols, keeps
        ):
            step = coalesce(
                F.log(col("goal") * keep * total_tokens / col("reached")),
                lit(-math.inf),
            ).alias("step")
            previous_checkpoint = checkpoint
            checkpoint = scratch.new_folder("cells")
            with scratch_scope(spark):
                # Materialize the steps: Spark can't split a skewed key when joining directly to their aggregation.
                steps = materialize(
                    compute_marginal(level_col, share_col)
                    .filter("reached > 0")
                    .select(level_col, step)
                )
                updated_log_factor = col(log_factor_col) + coalesce("step", lit(0.0))
                cells = (
                    cells.join(steps, level_col, "left")
                    .withColumn(log_factor_col, updated_log_factor)
                    .drop("step")
                )
                cells.write.parquet(checkpoint.uri)
            cells = spark.read.schema(cells.schema).parquet(checkpoint.uri)
            if previous_checkpoint:
                previous_checkpoint.remove()
        if (
            sum_column(cells, F.abs(expected_tokens - col("before")))
            <= _TOLERANCE * total_tokens
        ):
            break
    gap = F.max(
        F.abs(col("reached") / (sum_column(cells, expected_tokens) or 1) - col("goal"))
    )
    gaps = [
        compute_marginal(level_col, share_col).agg(gap).first()[0] or 0.0
        for level_col, share_col in zip(level_cols, share_cols)
    ]
    return cells.select(*level_cols, *log_factor_cols), max(gaps)


def _profile_documents(
    docs: DataFrame, tokens: str | None, topic: str | None
) -> tuple[DataFrame, str, str]:
    """Return the documents with token count and topic columns, plus those column names. Spark prunes unused ones."""
    derived_cols = unique_column_name(docs, "n_tokens"), unique_column_name(
        docs, "topic"
    )
    return (
        with_tokens_and_topic(docs, names=derived_cols),
        tokens or derived_cols[0],
        topic or derived_cols[1],
    )


def _profile_and_fit(
    docs: DataFrame,
    tokens: str,
    topic: str,
    keep: float,
    targets: Targets | None,
    seed: int,
) -> tuple[DataFrame, Mixture | TemperedMixture]:
    profile_exprs = [
        col(tokens).cast("bigint").alias("n_tokens"),
        col(topic).alias("topic"),
        draw(seed).alias("draw"),
    ]
    profiles = materialize(docs.select("doc_id", "source", "lang", *profile_exprs))
    mixture = (
        fit(profiles, targets, keep)
        if targets
        else fit_tempered(profiles, ["source", "lang", "topic"], keep)
    )
    severity = logging.WARNING if mixture.gap > _GAP_TOLERANCE else logging.INFO
    log.log(
        severity,
        "the mix's expected shares of tokens are up to %.3g off their targets",
        mixture.gap,
    )
    return profiles, mixture


def _cell_columns(num_dims: int) -> list[list[str]]:
    """Return the column names for a cell's levels, target shares and log factors."""
    return [
        [f"{prefix}_{dimension}" for dimension in range(num_dims)]
        for prefix in ("level", "share", "log")
    ]


def _aggregate_cells(docs: DataFrame, levels: list[Column], tokens: str) -> DataFrame:
    group_keys = (
        level.alias(name) for level, name in zip(levels, _cell_columns(len(levels))[0])
    )
    return docs.groupBy(*group_keys).agg(
        F.sum(greatest(col(tokens), lit(0))).cast("double").alias("size")
    )


def _sampling_probability(log_factors: list[Column] | list[str]) -> Column:
    """Return the product of the factors, computed from their logarithms and capped at 1."""
    return exp(
        least(
            sum(col(term) if isinstance(term, str) else term for term in log_factors),
            lit(0.0),
        )
    )


def _null_safe_key(name: str) -> Column:
    """Encode a column as a non-null join key that distinguishes null from every string."""
    return coalesce(concat(lit("="), col(name).cast("string")), lit("")).cast("binary")


def _level_index(name: str, shares: Mapping[str | None, float]) -> Column:
    """Return the index of a row's value in ``shares``, or ``len(shares)`` if it isn't listed."""
    values = list(shares)
    value = col(name).cast("string")
    listed_index = (
        nullif(array_position(lit(values).cast("array<string>"), value), lit(0)) - 1
    )
    null_index = when(
        value.isNull(), values.index(None) if None in values else len(values)
    )
    return coalesce(listed_index, null_index, lit(len(values))).cast("int")
