import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyard.llm import queries
from tallyard.llm.exact_dedup import Deduplicator, drop_exact_duplicates
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, make_documents
from tests.support import sample_dir, collect_multiset

SCHEMA = "doc_id bigint, text string"
DEDUP_RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def write_landing_file(landing_dir, offset_seconds, *rows):
    """Write a Parquet file with the given mtime offset and a name that needs URL and glob escaping."""
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"at [{offset_seconds}] +5%.parquet"
    pq.write_table(pa.table(list(zip(*rows, strict=True)), ["doc_id", "text"]), path)
    os.utime(path, (1e9 + offset_seconds, 1e9 + offset_seconds))


def by_length(text):
    """Return the text length as a digest, to force hash collisions."""
    return F.length(text).cast("string").cast("binary")


def test_dedup_decisions_match_duckdb(spark):
    data_dir = sample_dir("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(
        Path(queries.__file__).with_name("exact_duplicates.sql").read_text()
    )
    result_df = queries.exact_duplicates(spark, data_dir)
    assert result_df.columns == expected.columns and collect_multiset(
        result_df
    ) == Counter(expected.fetchall())


def test_rocksdb_state_persists_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    write_landing_file(landing_dir, 1, (5, "Same"), (2, "É"))
    Deduplicator(spark, str(landing_dir), SCHEMA, state_dir).catch_up()
    write_landing_file(landing_dir, 2, (7, "sAME"), (1, "same"), (3, "é"))
    restarted = Deduplicator(spark, str(landing_dir), SCHEMA, state_dir)
    query = restarted.start()
    query.awaitTermination()
    (operator,) = query.lastProgress.stateOperators
    assert operator.numRowsTotal == 3 and "rocksdbSstFileSize" in operator.customMetrics
    assert sorted(
        collect_multiset(restarted.decisions(), *DEDUP_RESULT_COLUMNS).elements()
    ) == [
        (1, 7, 3, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (5, 7, 3, False),
        (7, 7, 3, True),
    ]


@pytest.mark.parametrize("second", [9, 1], ids=["later file", "back-dated file"])
def test_byte_comparison_resolves_hash_collisions(spark, tmp_path, second):
    deduplicator = Deduplicator(
        spark, str(tmp_path / "inbox"), SCHEMA, digest=by_length
    )
    write_landing_file(tmp_path / "inbox", 5, (1, "cat"), (2, "CAT"))
    deduplicator.catch_up()
    write_landing_file(tmp_path / "inbox", second, (3, "dog"), (4, "Dog"))
    assert sorted(
        collect_multiset(
            deduplicator.catch_up().decisions(), *DEDUP_RESULT_COLUMNS
        ).elements()
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
    ]


@pytest.mark.parametrize("locators", [0, 1000], ids=["shuffled", "broadcast"])
def test_detects_single_hash_collision_among_many_duplicates(
    spark, tmp_path, monkeypatch, locators
):
    monkeypatch.setattr("tallyard.llm.exact_dedup.BROADCAST_LOCATORS", locators)
    write_landing_file(
        tmp_path,
        1,
        *((doc_id, "cot" if doc_id == 77 else "cat") for doc_id in range(500)),
    )
    decisions_df = (
        Deduplicator(spark, str(tmp_path), SCHEMA, digest=by_length)
        .catch_up()
        .decisions()
    )
    assert collect_multiset(decisions_df, "keep_id", "group_size") == {
        (499, 499): 499,
        (77, 1): 1,
    }


def test_digest_match_raises_when_original_file_is_missing(spark, tmp_path):
    write_landing_file(tmp_path, 1, (1, "cat"))
    deduplicator = Deduplicator(spark, str(tmp_path), SCHEMA).catch_up()
    next(tmp_path.iterdir()).unlink()
    write_landing_file(tmp_path, 2, (2, "cat"))
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        deduplicator.catch_up()


def test_keeps_one_row_per_text_with_all_columns(spark):
    hot_key_rows = [(doc_id, "Hot" if doc_id % 2 else "hot") for doc_id in range(900)]
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, *hot_key_rows])
    deduplicated_df = drop_exact_duplicates(docs_df)
    expected = {*EDGE_CASE_ROWS, hot_key_rows[-1]} - {(None, None), (9001, None)}
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_handles_empty_table_and_empty_landing_dir(spark, tmp_path):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []
    assert (
        Deduplicator(spark, str(tmp_path), SCHEMA).catch_up().decisions().collect()
        == []
    )
