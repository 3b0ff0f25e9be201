"""Tests comparing the corpus jobs and pipeline with reference implementations on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from creditlake.llm import jobs, jobs_sql
from creditlake.storage import materialise_as_parquet
from tests.llm import support
from tests.support import assert_matches_sql, assert_rows


def read_table_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_tables):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_tables, "documents")
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts, library_tokenizer):
    return {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_repeated_span_report(spark, sample_tables, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = [
        (
            doc_id,
            len(original),
            len(original) - len(retained),
            len(spans),
            sha256(retained),
        )
        for doc_id, original, (spans, retained) in zip(
            texts, encoded_texts, support.brute_force_repeated_spans(encoded_texts, 400)
        )
    ]
    assert_rows(jobs.repeated_span_report(spark, sample_tables), expected)


def test_near_duplicate_report(spark, sample_tables, texts):
    fingerprints = {
        doc_id: support.reference_simhash(text) for doc_id, text in texts.items()
    }
    expected = []
    for group in support.find_near_duplicate_groups(fingerprints.values(), 2):
        member_ids = [
            doc_id for doc_id in fingerprints if fingerprints[doc_id] in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert_rows(jobs.near_duplicate_report(spark, sample_tables), expected)


def test_approximate_neighbours(spark, sample_tables):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(sample_tables, "embeddings")
    }
    exact = support.brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5, support.cosine
    )
    approximate = jobs.approximate_neighbours(spark, sample_tables).collect()
    assert len(approximate) == len(exact)
    assert len(
        {row[::2] for row in approximate} & {row[::2] for row in exact}
    ) >= 0.9 * len(exact)
    for row in approximate:
        assert row.score == pytest.approx(
            support.cosine(vectors[row.query_id], vectors[row.vec_id]), abs=1e-14
        )


def test_top_inner_products(spark, sample_tables):
    assert_matches_sql(
        jobs.top_inner_products(spark, sample_tables),
        jobs_sql.TOP_INNER_PRODUCTS_SQL,
        sample_tables,
    )


def test_shard_report(spark, sample_tables, texts):
    rows = jobs.shard_report(spark, sample_tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_tokenization_round_trip(spark, sample_tables, texts, token_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(texts[doc_id].encode()),
        )
        for doc_id, ids in token_ids.items()
    ]
    assert_rows(jobs.tokenization_round_trip(spark, sample_tables), expected)


def test_token_file_round_trip(spark, sample_tables, token_ids):
    offsets = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert_rows(jobs.token_file_round_trip(spark, sample_tables), expected)


def test_quality_scores_are_accurate_without_label_leakage(spark, data_dir, tmp_path):
    tables_dir = data_dir / "sf0.01"
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_scores(spark, str(tables_dir)).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        (row["doc_id"], row["quality"]) for row in read_table_rows(tables_dir, "labels")
    ]
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == label
                for doc_id, label in labels
                if rows_by_id[doc_id].held_out
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        (doc_id, label ^ rows_by_id[doc_id].held_out) for doc_id, label in labels
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(tables_dir / "documents.parquet")
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), rows_by_id.values())


def test_pseudonymised_documents(spark, sample_tables, texts):
    rows = jobs.pseudonymised_documents(spark, sample_tables).collect()
    assert len(rows) == len(texts) and any(row.n_pseudonyms for row in rows)
    for row in rows:
        assert (row.text == texts[row.doc_id]) == (row.n_pseudonyms == 0)
        assert not any(
            pii in row.text
            for pii in re.findall(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}", texts[row.doc_id])
        )


def test_mixture_report(spark, sample_tables, texts):
    rows = jobs.mixture_report(spark, sample_tables).collect()
    budgets = {(row.domain, row.lang, row.source): row.leaf_budget for row in rows}
    assert sum(budgets.values()) == round(
        0.8 * sum(len(text.split()) for text in texts.values())
    )
    web_budget = sum(
        budget for (domain, _, _), budget in budgets.items() if domain == "web"
    )
    assert web_budget / sum(budgets.values()) == pytest.approx(0.4, abs=0.01)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_tables, library_tokenizer
):
    rows = [tuple(row.values()) for row in read_table_rows(sample_tables, "documents")]
    long_text = " ".join(row[1] for row in rows[:80])
    rows += [
        rows[0],
        (None, rows[1][1], None, None, None),
        (-1, None, "en", "src0", None),
        (-2, "", None, "new", 0),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = support.create_documents_df(
        spark, [*rows, (-3, long_text, None, None, len(long_text))], schema
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise_as_parquet(stage(spark, docs_df, sample_tables))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            [row[:5] for row in support.collect_and_assert_passthrough(docs_df)]
        )
    filtered, deduplicated, pseudonymised, sampled = stage_outputs

    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_tables, "labels")
    }
    assert (
        np.mean(
            [
                (doc_id in {row[0] for row in filtered}) == label
                for doc_id, label in labels.items()
            ]
        )
        >= 0.95
    )
    assert set(deduplicated) < set(filtered)
    assert len(deduplicated) == len(
        support.find_near_duplicate_groups(
            (support.reference_simhash(row[1]) for row in filtered), 2
        )
    )
    rewritten = set(pseudonymised) - set(deduplicated)
    assert (
        len(pseudonymised) == len(deduplicated)
        and rewritten
        and all(row[4] == len(row[1]) for row in rewritten)
    )
    assert set(sampled) < set(pseudonymised) and max(Counter(sampled).values()) == 2

    tokenized_df = corpus_pipeline.tokenize(spark, docs_df, sample_tables)
    expected = [
        (row[0], library_tokenizer.encode(row[1] or "").ids, True) for row in sampled
    ]
    assert_rows(tokenized_df.select("doc_id", "token_ids", "round_trips"), expected)


def test_pipeline_handles_empty_tables(spark, sample_tables, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
