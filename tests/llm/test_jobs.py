"""Test the jobs and pipeline on full generated tables against pure-Python reference results."""

from __future__ import annotations

import hashlib
import html
import re
import subprocess
import sys
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from paycohort.llm import jobs
from paycohort.llm.corpus import read
from paycohort.llm.secret_scan import find_secrets
from tests.llm.support import make_df, add_conflicting_columns
from tests.llm.test_chosen_path import brute_force
from tests.llm.test_packing import assert_packed, reference_token_ids

JOBS = """near_duplicate_documents source_mix nearest_neighbours page_texts quality_grades threaded_conversations
    packed_pieces near_duplicate_embeddings licence_report secret_report""".split()


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    """Return a directory of generated tables with every fourth document's labels held out."""
    source_dir = data_root / "sf0.01"
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "embeddings", "pages", "conversations"):
        (corpus_dir / f"{name}.parquet").symlink_to(source_dir / f"{name}.parquet")
    labels = pq.read_table(source_dir / "labels.parquet")
    pq.write_table(
        labels.filter(labels["doc_id"].to_numpy() % 4 > 0),
        corpus_dir / "labels.parquet",
    )
    return corpus_dir


@pytest.fixture(scope="module")
def task_code() -> list[bytes]:
    return []


@pytest.fixture(scope="module")
def results(spark, data_dir, task_code) -> dict[str, list[dict]]:
    original_create_judf = UserDefinedFunction._create_judf

    def capture_udf(udf, function):
        task_code.append(cloudpickle.dumps(function))
        return original_create_judf(udf, function)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(UserDefinedFunction, "_create_judf", capture_udf)
        tables = pool.map(
            lambda name: getattr(jobs, name)(spark, str(data_dir))
            .toArrow()
            .to_pylist(),
            JOBS,
        )
        return dict(zip(JOBS, tables, strict=True))


def read_rows(directory, name: str) -> list[dict]:
    return pq.read_table(directory / name).to_pylist()


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents.parquet")
    }


def test_udfs_unpickle_without_package_installed(results, task_code, tmp_path):
    script = (
        "import pickle, sys, pyspark.core.broadcast as broadcast; broadcast._from_id = str;"
        "sys.modules['paycohort'] = None; list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_code),
        cwd=tmp_path,
        check=True,
    )
    assert len(task_code) > 10


def test_source_mix_upsamples_to_150_percent(results, texts):
    rows = results["source_mix"]
    sampled_words = Counter()
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for row in rows:
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert all(
        n_words == round(target) for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )


def test_embedding_jobs_find_neighbours_and_keep_distinct_vectors(results, data_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(data_dir, "embeddings.parquet")
    }
    expected = {
        (query, vec_id)
        for query in vectors
        if query % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query},
            key=lambda vec_id: -vectors[query] @ vectors[vec_id],
        )[:20]
    }
    actual = {(row["query_id"], row["vec_id"]) for row in results["nearest_neighbours"]}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )
    assert sorted(
        row["vec_id"] for row in results["near_duplicate_embeddings"] if row["kept"]
    ) == sorted(vectors)


def test_page_texts_extracts_article_content(results, data_dir):
    expected = {}
    for page in read_rows(data_dir, "pages.parquet"):
        article = (
            re.search("(?s)<article>(.*)</article>", page["html"])[1]
            .replace("<b>", "")
            .replace("<br>", " ")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        expected[page["page_id"]] = (
            text := "\n\n".join(filter(None, blocks)),
            len(text),
        )
    assert {
        row["page_id"]: (row["text"], row["n_chars"]) for row in results["page_texts"]
    } == expected


def test_quality_filter_separates_held_out_clean_and_low_quality_documents(
    results, data_root
):
    kept_by_id = {row["doc_id"]: row["kept"] for row in results["quality_grades"]}
    held_out = [
        row
        for row in read_rows(data_root / "sf0.01", "labels.parquet")
        if row["doc_id"] % 4 == 0
    ]
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in held_out
                if row["quality"] and not row["toxic"]
            ]
        )
        >= 0.97
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.1
    )


def test_quality_filter_rejects_held_out_toxic_documents_with_more_labels(
    spark, data_root, tmp_path
):
    labels = pq.read_table(data_root / "sf0.1/labels.parquet")
    is_held_out = labels["doc_id"].to_numpy() % 4 == 0
    pq.write_table(labels.filter(~is_held_out), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    kept_by_id = dict(
        jobs.quality_grades(spark, str(tmp_path)).select("doc_id", "kept").collect()
    )
    held_out = labels.filter(is_held_out).to_pylist()
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in held_out
                if row["quality"] and row["toxic"]
            ]
        )
        <= 0.08
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.04
    )
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in held_out
                if row["quality"] and not row["toxic"]
            ]
        )
        >= 0.985
    )


def test_conversations_without_quotes_preserve_turn_order(results, data_dir):
    expected = {}
    for row in sorted(
        read_rows(data_dir, "conversations.parquet"), key=lambda row: row["turn"]
    ):
        turn = f"<|im_start|>{row['role']}\n{row['text'].strip()}<|im_end|>\n"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + turn
    assert {
        row["conv_id"]: row["text"] for row in results["threaded_conversations"]
    } == expected


def test_packed_piece_checksums_match_reference_token_ids(results, texts):
    ids_by_doc = {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in texts.items()
    }
    token_counts = Counter()
    for piece in results["packed_pieces"]:
        assert piece["ids_crc32"] == zlib.crc32(
            ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_near_duplicate_documents_match_brute_force(results, texts):
    actual = {
        row["doc_id"]: (row["n_links"], row["class_id"])
        for row in results["near_duplicate_documents"]
    }
    assert actual == brute_force(texts)


def test_licence_report_counts_base_notices(results, texts):
    for row in results["licence_report"]:
        words = re.findall(
            rb"[0-9a-z\x80-\xff]+", texts[row["doc_id"]].encode().lower()
        )
        phrases = zip(
            [phrase.encode().split() for phrase in jobs.BASE_NOTICES],
            ("mit", "apache", "gpl"),
            strict=True,
        )
        matches = {
            i: label
            for phrase, label in phrases
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row["base_labels"] == ",".join(sorted(set(matches.values())))
            and 0 <= row["score"] <= 1
        )
    labels = {row["labels"] for row in results["licence_report"]}
    assert labels >= {"", "mit", "apache", "gpl", "cc-by-nc", "proprietary"}


def test_secret_report_lists_findings(results, texts):
    for row in results["secret_report"]:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end, *_ in find_secrets(texts[row["doc_id"]])
        ]
        base_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        assert (row["spans"], row["base_sha256"]) == (
            ",".join(spans),
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == base_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
    assert any(row["n_assign"] for row in results["secret_report"])


def test_pipeline_applies_every_stage(spark, data_dir, results, texts, tmp_path):
    pieces = corpus_pipeline.run(spark, str(data_dir), str(tmp_path))
    filtered, deduplicated, masked, mixed, _ = (
        read_rows(tmp_path, name) for name, _ in corpus_pipeline.STAGES
    )
    columns = read(spark, str(data_dir), "documents").columns
    assert all(
        list(rows[0]) == columns for rows in (filtered, deduplicated, masked, mixed)
    )
    assert {row["doc_id"] for row in filtered} == {
        row["doc_id"] for row in results["quality_grades"] if row["kept"]
    }

    components = brute_force({row["doc_id"]: row["text"] for row in filtered})
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {root for _, root in components.values()}
    )

    assert len(masked) == len(deduplicated) and not any(
        find_secrets(row["text"]) for row in masked
    )
    assert all(
        (row["text"] == texts[row["doc_id"]])
        != bool(find_secrets(texts[row["doc_id"]]))
        for row in masked
    )

    n_words = [
        sum(len(row["text"].split()) for row in rows) for rows in (masked, mixed)
    ]
    assert abs(n_words[1] - 1.5 * n_words[0]) <= 10 and all(
        row["n_chars"] == len(row["text"]) for row in mixed
    )
    assert_packed(
        pieces.collect(),
        [(row["doc_id"], row["source"], row["text"]) for row in mixed],
        1024,
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows(spark, tmp_path, is_empty):
    # The password is synthetic test data.
    long_text = " ".join(map(str, range(100_000))) + " password=madeup123"
    rows = [
        (1, None, None),
        (2, "a", ""),
        (None, None, "no id"),
        (3, "a", "twice"),
        (3, "a", "twice"),
        (4, "a", long_text),
    ]
    docs = add_conflicting_columns(make_df(spark, [] if is_empty else rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = make_df(
        spark, [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    mixed = spark.read.parquet(f"{tmp_path}/source_mix")
    assert (
        mixed.columns == docs.columns
        and mixed.filter("shard <> 'theirs' OR text LIKE '%madeup%'").isEmpty()
    )
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == (
        set() if is_empty else {None, 3, 4}
    )
