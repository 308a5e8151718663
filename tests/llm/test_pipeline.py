"""Tests that pipeline stages apply in order and every query handles edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from footfall.llm import queries
from footfall.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PIECES_SCHEMA = (
    "doc_id:bigint,piece:int,start:bigint,length:bigint,"
    "ids_crc32:bigint,sequence_id:bigint,offset:bigint"
)
EXPECTED_SCHEMAS = {
    corpus_pipeline.run: PIECES_SCHEMA,
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,rejected_by:string",
    queries.language_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.packed_pieces: PIECES_SCHEMA,
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.quality_sample: "doc_id:bigint,log_weight:double,sampling_key:double,kept:boolean",
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_lines_removed:bigint",
    queries.contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
}


def test_each_stage_drops_expected_documents(small, tmp_path):
    rng = random.Random(1)
    footer = generate_text(rng, 12)
    question = generate_text(rng, 15)
    story_words = generate_text(rng, 200).split()
    clean_rows = [(n, f"{generate_text(rng, 150)}\n{footer}") for n in range(20)]
    low_quality_rows = [
        (n, generate_text(rng, 30 * (n - 19)).replace(" ", "$$$ "))
        for n in range(20, 30)
    ]
    # Same text with different line breaks, so only document-level deduplication detects it.
    reflowed_text = "\n".join(
        " ".join(story_words[i : i + 20]) for i in range(0, 200, 20)
    )
    rows = [
        *clean_rows,
        clean_rows[0],
        *low_quality_rows,
        (30, None),
        (31, clean_rows[1][1]),
        (32, " ".join(story_words)),
        (33, reflowed_text),
    ]
    rows += [
        (34, f"{generate_text(rng, 40)} {question}"),
        (None, generate_text(rng, 20_000)),
    ]
    labels = [(n, int(n < 20)) for n in range(5, 27)]
    corpus_dir = corpus.write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    docs_df = corpus.with_colliding_columns(
        queries.read_table(small, corpus_dir, "documents")
    )
    expected_dtypes = docs_df.dtypes
    doc_ids = {doc_id for doc_id, _ in rows}
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(small, docs_df, corpus_dir), name)
        retained_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        corpus.assert_colliding_columns_preserved(retained_rows)
        dropped_ids_by_stage.append(
            doc_ids - (doc_ids := {row.doc_id for row in retained_rows})
        )
    assert dropped_ids_by_stage == [set(range(20, 31)), {31}, {33}, {34}]
    assert [row.doc_id for row in retained_rows if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in retained_rows)
    assert {
        row.doc_id for row in corpus_pipeline.pack(small, docs_df, corpus_dir).collect()
    } == doc_ids


@pytest.fixture(scope="module")
def results(request, small, tmp_path_factory):
    """Run the selected queries on edge-case and empty tables, concurrently to keep cores busy."""
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 150), generate_text(rng, 150)]
    edge_case_tables = {
        "documents": [
            *enumerate(texts),
            (None, None),
            (None, texts[-1]),
            (7, texts[-1]),
        ],
        "labels": [
            (7, 1, 1),
            (7, 0, 0),
            (6, 1, None),
            (0, None, 1),
            (None, 0, 1),
            (99, 1, 0),
        ],
        "benchmark": [(None, None), (1, "one"), (1, "one")],
        "pages": [(None, None, None), (1, "", "<p>text"), (1, "", "<p>text")],
    }
    corpus_dirs = {
        kind: corpus.write_corpus(tmp_path_factory.mktemp(kind), **tables)
        for kind, tables in (("odd", edge_case_tables), ("empty", {}))
    }

    def run_query(query, kind):
        result_df = query(small.newSession(), corpus_dirs[kind])
        return result_df.schema.simpleString(), result_df.collect()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["query"], params["kind"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["odd", "empty"])
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema(results, query, kind):
    schema, rows = results[query, kind].result()
    assert schema == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert bool(rows) == (kind == "odd")
