"""Tests for token budget allocation and mixture sampling. Expected budgets are computed by hand."""

import random
from collections import Counter, defaultdict

import pytest

from creditlake.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from tests.llm.support import collect_and_assert_passthrough, create_documents_df
from tests.support import get_physical_plan

LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2, "books/en": 1}),
]
SUPPLY = {
    ("web", "en"): 1000,
    ("web", "de"): 50,
    ("web", None): 500,
    ("books", "en"): 80,
    ("books", "de"): 900,
}
SCHEMA = "doc_id long, text string, domain string, lang string"


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (160, 1, [60, 30, 30, 20, 20]),
        (800, 1, [367, 50, 183, 80, 120]),
        (800, 2.5, [317, 125, 158, 100, 100]),
        (2400, 1, [1000, 50, 500, 80, 770]),
        (9999, 1, [1000, 50, 500, 80, 900]),
    ],
    ids=[
        "no shortage",
        "siblings make it up",
        "epochs add supply",
        "a whole subtree is short",
        "all are short",
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    rows = [
        (list(path), n_tokens)
        for path, n_tokens in (SUPPLY | {("spam", "en"): 10**6}).items()
    ]
    budgets_df = allocate_leaf_budgets(
        spark.createDataFrame(rows, "path array<string>, supply long"),
        LEVELS,
        total,
        max_epochs,
    )
    actual = {tuple(row.path): row.budget for row in budgets_df.collect()}
    assert actual == dict(zip(SUPPLY, expected)) | {("spam", "en"): 0}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    leaves = [("web", "en")] * 12 + [
        ("web", "de"),
        ("web", None),
        ("books", "en"),
        (None, "en"),
        ("spam", "en"),
    ]
    rows = [
        (doc_id, "word\n" * rng.randint(1, 40), *rng.choice(leaves))
        for doc_id in range(600)
    ]
    edge_cases = [(None, None), (None, ""), (700, "twice over"), (700, "twice over")]
    return [
        *rows,
        *((*row, "web", "de") for row in edge_cases),
        (701, "long " * 50_000, "spam", "de"),
    ]


@pytest.mark.usefixtures("many_tasks")
def test_fills_leaf_budget_with_full_epochs_then_shortest_prefix(spark, rows):
    sampled_df = sample_mixture(
        create_documents_df(spark, rows, SCHEMA),
        LEVELS,
        total_tokens=11_000,
        max_epochs=2.5,
    )
    rows_by_leaf = defaultdict(list)
    for row in collect_and_assert_passthrough(sampled_df):
        assert row.n_tokens == len((row.text or "").split())
        rows_by_leaf[row.domain, row.lang, row.leaf_budget].append(row)
    assert (
        sum(budget for _, _, budget in rows_by_leaf) == 11_000
        and len(rows_by_leaf) == 5
    )
    assert "Python" not in get_physical_plan(sampled_df).replace(
        "applySchemaToPythonRDD", ""
    )

    for (*leaf, budget), sampled_rows in rows_by_leaf.items():
        input_counts = Counter(row for row in rows if list(row[2:]) == leaf)
        assert 0 <= sum(row.n_tokens for row in sampled_rows) - budget < 40
        epochs = range(max(row.epoch for row in sampled_rows) + 1)
        *full_epochs, last_epoch = (
            Counter(row[:4] for row in sampled_rows if row.epoch == epoch)
            for epoch in epochs
        )
        assert (
            all(epoch_counts == input_counts for epoch_counts in full_epochs)
            and last_epoch <= input_counts
        )
        assert len(full_epochs) == (0 if leaf == ["web", "en"] else 2)


def test_larger_budget_extends_sample_for_same_seed(spark, rows):
    def sample_doc_ids(rows, total_tokens, seed):
        sampled_df = sample_mixture(
            create_documents_df(spark, rows, SCHEMA),
            LEVELS[:1],
            total_tokens,
            tokens="doc_id",
            seed=seed,
        )
        return {row.doc_id for row in sampled_df.collect()}

    small_sample = sample_doc_ids(rows, 9_000, seed=1)
    assert small_sample < sample_doc_ids(rows[::-1], 20_000, seed=1)
    assert small_sample != sample_doc_ids(rows, 9_000, seed=2)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "web", "en")]], ids=["no rows", "no tokens"]
)
def test_sample_is_empty_when_input_has_no_tokens(spark, rows):
    assert sample_mixture(create_documents_df(spark, rows, SCHEMA), LEVELS).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
