import re
from collections import Counter

from pyspark.sql import functions as F

from tallyard.llm.shuffles import salted_join
from tallyard.llm.words import split_words
from tallyard.llm.workers import batch_by_size
from tallyard.session import settings_applied
from tests.llm.corpus import generate_text


def test_salted_join_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    key_counts_df = skewed_df.groupBy("key").count()
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings_applied(spark, settings):
        joined_df = salted_join(skewed_df, key_counts_df, key_counts_df, "id")
        rows = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, 1 if n % 3 else 10_000) for n in range(30_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 3000


def test_split_words_is_consistent_across_chunks():
    texts = ["", "Élan, ÉLAN_x2. élan", generate_text(1, 70_000), "..."]
    words = split_words(texts, [3])
    word_pattern = re.compile(r"[^\W_]+")
    expected = [
        (n, *match.span())
        for n, text in enumerate(texts)
        for match in word_pattern.finditer(text)
    ]
    assert list(zip(words.owners, words.starts, words.ends, strict=True)) == expected
    lowercase_words = [
        texts[text_idx][start:end].lower() for text_idx, start, end in expected
    ]
    for terms, hashes in (
        (lowercase_words, words.hashes),
        ([word[:3] for word in lowercase_words], *words.stems),
    ):
        assert (
            len(set(zip(terms, hashes, strict=True)))
            == len(set(terms))
            == len(set(hashes))
        )
    assert words.opens_sentence[:6].tolist() == [True, False, False, True, True, False]


def test_batches_respect_size_limit_unless_single_item_exceeds_it():
    assert list(batch_by_size([400, 400, 400, 5000, 1], int, 1000)) == [
        [400, 400],
        [400],
        [5000],
        [1],
    ]
