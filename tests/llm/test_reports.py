"""Tests for the reports and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.llm.test_bpe import REFERENCE_ENCODING
from tests.llm.test_tokens import BYTES, WORDS, reference_token_ids
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    write_parquet,
)
from weirline import cli
from weirline.llm import duckdb_sql, reports
from weirline.llm.cli import COMMANDS
from weirline.llm.corpus import NUM_FOLDS, in_fold
from weirline.llm.toxicity import fit_severity_model
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise


@pytest.fixture(scope="module")
def samples(small_tables) -> str:
    """Return the path to sample tables with enough labels for training."""
    return str(Path(small_tables).with_name("sf0.01"))


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    return dict(
        collect_sorted_rows(
            pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=["doc_id", column]
            )
        )
    )


@pytest.mark.parametrize(
    "report, sql",
    [
        (reports.near_duplicate_groups, duckdb_sql.NEAR_DUPLICATE_GROUPS),
        (reports.quality_verdicts, duckdb_sql.TEXT_MEASURES),
        (reports.archived_pages, duckdb_sql.ARCHIVED_PAGES),
    ],
    ids=["groups", "measures", "archive"],
)
def test_report_matches_duckdb_sql(spark, samples, report, sql):
    expected = connect_duckdb(samples).sql(sql)
    assert_same_rows(report(spark, samples).select(*expected.columns), expected)


def test_quality_scores_predict_held_out_labels(spark, samples):
    labels = read_column_by_id(samples, "labels", "quality")
    scores = collect_sorted_rows(reports.quality_scores(spark, samples))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in scores
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in scores)
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_language_model_outperforms_base_model_on_held_out_documents(spark, samples):
    scores = reports.language_model_scores(spark, samples).toPandas()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.95


def test_toxicity_grades_match_labels(spark, samples):
    labels = read_column_by_id(samples, "labels", "toxic")
    predictions = dict(
        collect_sorted_rows(
            reports.toxicity_grades(spark, samples).select("doc_id", "toxic")
        )
    )
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)


def test_toxicity_model_cross_validated_recall_and_precision(spark, samples):
    docs, labels = (
        load_table(spark, samples, name) for name in ("documents", "labels")
    )
    confusion_matrix = Counter()
    for fold in range(NUM_FOLDS):
        model = fit_severity_model(docs, labels.where(~in_fold(fold)))
        held_out_df = docs.join(labels.where(in_fold(fold)), "doc_id")
        confusion_matrix.update(
            collect_sorted_rows(
                held_out_df.select(
                    labels["toxic"], model.severity(col("text"))["toxic"]
                )
            )
        )
    tp = confusion_matrix[1, True]
    fn = confusion_matrix[1, False]
    fp = confusion_matrix[0, True]
    assert tp / (tp + fn) >= 0.8 and tp / (tp + fp) >= 0.95


def test_revisit_records_refer_to_response_page_id(spark, tmp_path):
    payloads = ["é" * 500, "x" * 999, "y" * 1000, None] * 3
    pages = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    write_parquet(
        tmp_path / "pages.parquet", pages, "page_id bigint, url string, html string"
    )
    archived_df = reports.archived_pages(spark, str(tmp_path))
    assert collect_sorted_rows(archived_df.select("page_id", "refers_to").dropna()) == [
        (0, 8),
        (2, 10),
        (4, 8),
        (6, 10),
    ]
    assert_same_rows(
        archived_df, connect_duckdb(str(tmp_path)).sql(duckdb_sql.ARCHIVED_PAGES)
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_byte_pair_digests_match_reference_tokenizer(spark, small_tables):
    expected = []
    for doc_id, text in read_column_by_id(small_tables, "documents", "text").items():
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        digests = [
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(reports.byte_pair_digests(spark, small_tables)) == expected
    )


def test_stored_and_packed_checksums_match_reference_tokenizer(spark, small_tables):
    expected_stored = []
    expected_pieces = []
    start = 0
    for doc_id, text in read_column_by_id(small_tables, "documents", "text").items():
        ids = [*reference_token_ids(WORDS, text), 2]
        expected_stored.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
        ids = [*reference_token_ids(BYTES, text), 1]
        pieces = {
            offset: ids[offset : offset + 2048] for offset in range(0, len(ids), 2048)
        }
        expected_pieces += [
            (doc_id, offset, len(piece), checksum(piece), len(ids))
            for offset, piece in pieces.items()
        ]
    assert (
        collect_sorted_rows(reports.stored_token_checksums(spark, small_tables))
        == expected_stored
    )
    assert (
        collect_sorted_rows(
            reports.packing_plan(spark, small_tables).drop("sequence_id", "offset")
        )
        == expected_pieces
    )


def test_cli_saves_padded_sequences(spark, small_tables, tmp_path):
    options = {
        "documents": f"{small_tables}/documents.parquet",
        "tokenizer": BYTES,
        "end-id": 1,
        "pad-id": 0,
        "save": tmp_path / "out",
    }
    argv = [
        "llm",
        "pack-sequences",
        *(f"--{name}={value}" for name, value in options.items()),
    ]
    assert cli.run(spark, cli.build_parser(COMMANDS).parse_args(argv)) == 0
    sequences = pq.read_table(tmp_path / "out").to_pandas()
    assert (
        set(sequences.ids.map(len)) == {4 * 2048}
        and sequences.n_tokens.mean() > 0.98 * 2048
    )


def test_pipeline_packs_clean_deduplicated_documents(spark, samples):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, samples).select("doc_id")
        )
    }
    quality, toxic = (
        read_column_by_id(samples, "labels", name) for name in ("quality", "toxic")
    )
    group_by_doc_id = {
        row[0]: row[2]
        for row in connect_duckdb(samples)
        .sql(duckdb_sql.NEAR_DUPLICATE_GROUPS)
        .fetchall()
    }
    packed_groups = {group_by_doc_id[doc_id] for doc_id in packed_ids}
    assert len(packed_groups) == len(packed_ids)
    clean_ids = [doc_id for doc_id in quality if quality[doc_id] and not toxic[doc_id]]
    assert sum(
        group_by_doc_id[doc_id] in packed_groups for doc_id in clean_ids
    ) >= 0.95 * len(clean_ids)
    assert not any(quality.get(doc_id) == 0 for doc_id in packed_ids)
    assert sum(toxic.get(doc_id, 0) for doc_id in packed_ids) <= 0.2 * sum(
        toxic.values()
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_columns(spark, samples, is_empty):
    texts = read_column_by_id(samples, "documents", "text")
    quality, toxic = (
        read_column_by_id(samples, "labels", name) for name in ("quality", "toxic")
    )
    clean_text = max(
        (texts[doc_id] for doc_id in quality if quality[doc_id] and not toxic[doc_id]),
        key=len,
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, clean_text),
        (20, clean_text),
        (21, clean_text),
        (None, clean_text),
    ]
    docs = documents(spark, [] if is_empty else rows)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, samples))
    assert collect_sorted_rows(docs.where("start = 0").select("doc_id")) == (
        [] if is_empty else [(None,), (20,)]
    )
