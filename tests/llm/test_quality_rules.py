import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from driftload.control import create_local_df
from driftload.llm import robust_covariance
from driftload.llm.quality_rules import drop_outliers, evaluate_quality
from driftload.llm.robust_covariance import chi_square_quantile, fit_groups
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_and_small_corpus_uses_only_fixed_thresholds(spark):
    rng = Random(0)
    fragments = ["a", "b", "c#", "<é>", " ", " ", " ", "\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(1, 50),
        generate_text(1, 40),
        generate_text(2).upper(),
    ]
    texts += ["".join(rng.choices(fragments, k=length)) for length in range(0, 150, 3)]
    for row in evaluate_quality(documents(spark, texts)).collect():
        assert (*row[1:6], row.base_failed) == reference_quality_metrics(
            texts[row.doc_id] or ""
        )
        assert (row.kept, row.distance) == (not row.base_failed, None)


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.5, 1), (0.975, 2), (0.999, 6)]]
    assert actual == pytest.approx([0.4549, 7.3778, 22.4577], abs=1e-3)


def test_covariance_estimate_is_robust_to_clustered_outliers(spark, monkeypatch):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 270], [270, 225]])
    inliers = rng.multivariate_normal([50, -20], covariance, 1300)
    outliers = rng.multivariate_normal([130, -80], 100 * np.eye(2), 700)
    groups = {
        1: np.vstack([inliers, outliers]),
        2: np.full((30, 2), 3.0),
        3: inliers[:5],
    }
    rows = [
        (group, vector)
        for group, vectors in groups.items()
        for vector in vectors.tolist()
    ]
    points = create_local_df(spark, rows, "group long, vector array<double>")
    model = fit_groups(points, dimensions=2, min_points=20)
    contaminated_fit, constant_fit = sorted(model.table.collect())
    assert contaminated_fit.center == pytest.approx([50, -20], abs=2)
    assert np.linalg.inv(contaminated_fit.precision) == pytest.approx(
        covariance, rel=0.2
    )
    assert (constant_fit.center, constant_fit.precision) == ([3, 3], [[1, 0], [0, 1]])

    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_BYTES", 0)
    for row in model.measure(points.where("group = 1")).collect():
        deviation = np.subtract(row.vector, contaminated_fit.center)
        assert row.distance == pytest.approx(
            deviation @ contaminated_fit.precision @ deviation
        )


def test_drops_outliers_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed).replace(" ", "| ")

    inliers = [(n, generate_text(n), "xx", "blogs") for n in range(150)]
    inliers += [(n, generate_table_text(n), "xx", None) for n in range(200, 260)]
    inliers += [
        (300, generate_text(300), "xx", "rare"),
        (None, generate_text(301, 20_000), None, None),
        inliers[0],
    ]
    outliers = [
        (400, generate_table_text(400), "xx", "blogs"),
        (0, generate_text(401), "xx", None),
        (402, None, None, None),
    ]
    outliers += [
        (403, generate_table_text(403), "xx", "rare"),
        (404, generate_text(404).upper(), None, None),
    ]
    outliers += [
        (n, generate_text(500).upper(), "xx", "blogs") for n in range(500, 700)
    ]
    docs = add_conflicting_columns(
        create_local_df(spark, inliers + outliers, DOCUMENT_SCHEMA),
        "kept",
        "n_words",
        "group",
    )
    filtered_df = drop_outliers(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(inliers)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
