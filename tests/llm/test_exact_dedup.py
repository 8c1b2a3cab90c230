import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, documents
from tests.support.compare import (
    SKEW_JOIN_CONF,
    assert_same_rows,
    rows,
    run_duckdb,
    override_spark_conf,
)
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import find_exact_duplicates, lower_ascii, md5_bytes

TEXTS = ["Abc", "aBC", "abc ", "Éa", "éa", "ÉA", None, "", "İ", "i̇"]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda content: F.lit(b"all collide")]
)
def test_groups_only_identical_bytes_despite_hash_collisions(spark, content_hash):
    docs = documents(spark, TEXTS)
    grouped_df = find_exact_duplicates(
        docs, normalise=lower_ascii, content_hash=content_hash
    )
    keep_ids = [0, 0, 2, 3, 4, 3, 6, 6, 8, 9]
    assert collect_by_doc_id(grouped_df, "keep_id", "group_size", "kept") == [
        (keep_id, keep_ids.count(keep_id), keep_id == i)
        for i, keep_id in enumerate(keep_ids)
    ]


@pytest.mark.parametrize(("keep", "keeper"), [("smallest", -1), ("largest", 4)])
def test_null_ids_rank_last_and_duplicate_rows_share_kept_flag(spark, keep, keeper):
    docs = documents(
        spark, [(None, "a"), (-1, "a"), (4, "a"), (4, "a"), (4, "b"), (None, "c")]
    )
    grouped_df = find_exact_duplicates(docs, keep=keep)
    assert rows(
        grouped_df.select("text", "doc_id", "keep_id", "group_size", "kept")
    ) == [
        *(("a", doc_id, keeper, 4, doc_id == keeper) for doc_id in (None, -1, 4, 4)),
        ("b", 4, 4, 1, True),
        ("c", None, None, 1, True),
    ]


def test_hot_key_group_stays_intact_under_skew_join(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    with override_spark_conf(spark, SKEW_JOIN_CONF):
        sizes = rows(find_exact_duplicates(docs).groupBy("group_size", "kept").count())
    assert sizes == [(1, True, 20_000), (10_000, False, 9_999), (10_000, True, 1)]


def test_query_matches_reference_sql(spark, snapshots, tmp_path):
    documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    for sf_dir in (snapshots["medium"], str(tmp_path)):
        expected = run_duckdb(sf_dir, queries.EXACT_DUPLICATES_SQL)
        assert_same_rows(queries.exact_duplicates(spark, sf_dir), expected.fetchall())
