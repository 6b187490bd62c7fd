"""Tests that raking meets all marginal targets simultaneously and that sampling follows the fitted probabilities."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from farelane.llm import mixing
from tests.helpers import get_executed_plan, create_df, collect_to_pandas
from tests.llm.corpora import corpus, collect_row_counts, make_edge_case_rows


def compute_token_shares(pdf, dimension: str, weight) -> dict:
    token_counts = (pdf.n_tokens * weight).groupby(pdf[dimension].fillna("null")).sum()
    return (token_counts / token_counts.sum()).to_dict()


def test_sample_meets_targets_for_correlated_dimensions(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' WHEN id % 10 = 8 THEN 'code' END AS source",
        "IF(pmod(hash(id), 10) < IF(id % 10 < 6, 8, 4), 'en', 'de') AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "IF(id % 10 < 6, 50, 100) + id % 7 AS n_tokens",
    )
    targets = {
        "source": {"web": 0.3, "books": 0.3, None: 0.15},
        "lang": {"en": 0.4, "de": 0.4, "absent": 0.2},
        "topic": {"0": 0.5, "1": 0.5},
    }
    mixture = mixing.fit(docs, targets, keep=0.25)
    pdf = collect_to_pandas(
        docs.withColumns({"chance": mixture.probability(), "draw": mixing.draw(0)})
    )
    expected = {
        "source": {"web": 0.3, "books": 0.3, "null": 0.15, "code": 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.5, 1: 0.5, 2: 0},
    }
    assert mixture.gap < 1e-6
    assert (pdf.n_tokens * pdf.chance).sum() == pytest.approx(0.25 * pdf.n_tokens.sum())
    for dimension, target in expected.items():
        assert compute_token_shares(pdf, dimension, pdf.chance) == pytest.approx(
            target, abs=1e-6
        )
        assert compute_token_shares(
            pdf, dimension, pdf.draw < pdf.chance
        ) == pytest.approx(target, abs=0.02)


def test_raking_preserves_odds_ratio():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    sizes = np.array([400.0, 100, 100, 100])
    (row_factors, col_factors), gap = mixing.rake(
        levels, sizes, [np.array([0.5, 0.5])] * 2, 0.1
    )
    assert sizes * row_factors[levels[0]] * col_factors[
        levels[1]
    ] / 70 == pytest.approx([1 / 3, 1 / 6, 1 / 6, 1 / 3])
    assert gap < 1e-6


def test_infeasible_target_caps_probability_at_one_and_reports_gap(spark):
    docs = create_df(
        spark,
        "source string, n_tokens bigint",
        [("big", 990), ("small", 10), ("big", None), ("big", -5)],
    )
    mixture = mixing.fit(docs, {"source": {"big": 0.5, "small": 0.5}}, keep=0.18)
    assert dict(
        docs.select("source", mixture.probability()).collect()
    ) == pytest.approx({"big": 1 / 11, "small": 1})
    assert mixture.gap == pytest.approx(0.4)


@pytest.mark.parametrize("operator", [mixing.mix, mixing.sample])
@pytest.mark.parametrize(
    "keep, severity, gap", [(0.5, "WARNING", 1 / 10 - 1 / 41), (0.1, "INFO", 0)]
)
def test_logs_gap_and_warns_on_missed_target(
    spark, caplog, operator, keep, severity, gap
):
    rows = [(1, "", "web", "en", "law", 81), (2, "", "web", None, "law", 1)]
    docs = create_df(
        spark,
        "doc_id bigint, text string, source string, lang string, subject string, size bigint",
        rows,
    )
    with caplog.at_level("INFO", mixing.__name__):
        operator(docs, keep, tokens="size", topic="subject")
    logged = [
        (record.levelname, *record.args)
        for record in caplog.records
        if record.name == mixing.__name__
    ]
    assert logged == [(severity, pytest.approx(gap, abs=1e-6))]


def build_mixing_plan(spark, rows: list[tuple], keep: float = 0.5):
    docs = create_df(
        spark, "source string, lang string, subject string, n_tokens bigint", rows
    )
    docs = docs.withColumns({"doc_id": xxhash64(*docs.columns), "text": lit("")})
    return collect_to_pandas(mixing.mix(docs, keep, tokens="n_tokens", topic="subject"))


def test_temperature_sampling_upweights_small_sources(spark):
    sizes = {"big": 100**2, None: 50**2, "": 9**2, "tiny": 1}
    plan = build_mixing_plan(
        spark,
        [(source, "en", "law", size) for source, size in sizes.items()],
        keep=0.01,
    )
    expected = {"big": 100 / 160, "null": 50 / 160, "": 9 / 160, "tiny": 1 / 160}
    assert compute_token_shares(plan, "source", plan.probability) == pytest.approx(
        expected
    )


def test_rare_languages_are_fully_sampled_and_others_fill_token_budget(spark):
    sizes = {"en": 9_000, "de": 500} | {f"rare{i}": 5 for i in range(100)}
    plan = build_mixing_plan(
        spark, [("web", lang, "law", size) for lang, size in sizes.items()]
    )
    rare_rows = plan[plan.lang.str.startswith("rare")]
    assert list(rare_rows.probability) == [1] * 100 and rare_rows.sampled.all()
    assert (plan.n_tokens * plan.probability).sum() == pytest.approx(
        0.5 * plan.n_tokens.sum()
    )


def test_dominant_source_is_downweighted_against_many_small_sources(spark):
    sizes = {"hot": 30**2} | {f"small{i}": 1 for i in range(1_800)}
    plan = build_mixing_plan(
        spark, [(source, "en", "law", size) for source, size in sizes.items()]
    )
    expected = {source: size**0.5 / 1_830 for source, size in sizes.items()}
    assert compute_token_shares(plan, "source", plan.probability) == pytest.approx(
        expected
    )


def test_common_languages_keep_tempered_ratio_when_rare_language_factors_diverge(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_TOLERANCE", -1)
    sizes = {"en": 800**2, "de": 600**2} | {f"rare{i}": 9 for i in range(300)}
    plan = build_mixing_plan(
        spark, [("web", lang, "law", size) for lang, size in sizes.items()]
    )
    shares = compute_token_shares(plan, "lang", plan.probability)
    assert shares["en"] / shares["de"] == pytest.approx(8 / 6)
    assert (plan.probability[plan.n_tokens == 9] == 1).all()


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    rows = [
        ("a", "en", 900),
        ("a", "de", 200),
        ("b", "en", 100),
        (None, "de", 300),
        ("b", None, 1),
        ("c", "en", None),
    ]
    docs = create_df(spark, "source string, lang string, n_tokens bigint", rows)

    def compute_gaps_and_probabilities() -> list[float]:
        tempered = mixing.fit_tempered(docs, ["source", "lang"], 0.5)
        explicit = mixing.fit(
            docs,
            {"source": {"a": 0.5, "b": 0, "absent": 0.1}, "lang": {"en": 0.3}},
            0.5,
        )
        plans = [
            mixture.with_probability(docs, "chance").sort("n_tokens")
            for mixture in (tempered, explicit)
        ]
        return [
            tempered.gap,
            explicit.gap,
            *(row.chance for plan in plans for row in plan.collect()),
        ]

    # Both implementations apply the same updates, so they must agree after any number of iterations.
    monkeypatch.setattr(mixing, "_MAX_SWEEPS", 3)
    in_memory = compute_gaps_and_probabilities()
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 2)
    monkeypatch.delattr(mixing, "rake")
    assert compute_gaps_and_probabilities() == pytest.approx(in_memory, abs=1e-12)


def test_empty_input_returns_empty_plan_and_zero_tokens_default_to_keep_fraction(spark):
    assert build_mixing_plan(spark, []).empty
    plan = build_mixing_plan(spark, [("web", "en", "law", 0), (None, None, None, None)])
    assert list(plan.probability) == pytest.approx([0.5, 0.5])


def test_mix_and_sample_agree_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, f"keyword{doc_id % 9} twice keyword{doc_id % 9}")
            for doc_id in range(200)
        ),
    ]
    docs = corpus(spark, rows).withColumns(
        {"source": expr("string(doc_id % 3)"), "lang": lit(None).cast("string")}
    )
    plan = mixing.mix(docs, 0.5)
    sample = mixing.sample(docs, 0.5)
    expected_token_counts = {
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    }
    assert (
        collect_row_counts(plan, "doc_id", "n_tokens").keys() == expected_token_counts
    )
    assert collect_row_counts(sample, "doc_id") == collect_row_counts(
        plan.where("sampled"), "doc_id"
    )
    assert (
        plan.where("probability BETWEEN 0 AND 1").count() == len(rows)
        and sample.dtypes == docs.dtypes
    )


def test_uses_existing_topic_and_token_count_columns(spark):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id",
        "'same words' AS text",
        "'web' AS source",
        "'en' AS lang",
        "IF(id % 4 = 0, 'law', 'sport') AS subject",
        "IF(id % 4 = 0, 30, 20) AS n_tokens",
    )
    options = dict(
        keep=0.4,
        targets={"topic": {"law": 0.5, "sport": 0.5}},
        tokens="n_tokens",
        topic="subject",
    )
    plan = mixing.mix(docs, **options)
    sample = mixing.sample(docs, **options)
    assert dict(plan.select("topic", "probability").collect()) == pytest.approx(
        {"law": 0.6, "sport": 0.3}
    )
    assert collect_row_counts(sample, "doc_id") == collect_row_counts(
        plan.where("sampled"), "doc_id"
    )
    assert sample.dtypes == docs.dtypes and "Python" not in get_executed_plan(sample)


def test_rejects_targets_summing_to_more_than_one(spark):
    with pytest.raises(ValueError, match="more than 1"):
        mixing.fit(corpus(spark, []), {"source": {"a": 0.7, "b": 0.7}}, keep=0.5)
