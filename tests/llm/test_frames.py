import re

from pyspark.sql.functions import col

from fieldtoll.core import distribution
from fieldtoll.llm.bloom import BloomFilter, best_size
from fieldtoll.llm.decontamination import find_contamination
from fieldtoll.llm.frames import document_key, with_findings
from tests.llm.support import (
    assert_no_python_udfs,
    make_corpus,
    get_physical_plan,
    prose,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(10_000), best_size(10_000, 7), 7)
    candidates, rejected = bloom.split(spark.range(110_000), col("id"))
    assert (
        rejected.filter("id < 10000").isEmpty() and 10_500 < candidates.count() < 11_100
    )


def test_unmatched_rows_are_not_shuffled_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 0)
    documents = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )
    join_key = document_key("doc_id", "text")
    findings = documents.filter("text % 1000 = 0").select(
        join_key, col("text").alias("note")
    )

    result = with_findings(
        documents, join_key, findings, lambda alias: {"note": f"{alias}.note"}
    )

    notes = {row.text: row.note for row in result.collect()}
    assert notes == {str(n): None if n % 1000 else str(n) for n in range(50_000)}
    plan = result._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    row_counts = list(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan))
    )
    assert (
        row_counts
        and max(row_counts) < 2000
        and "Broadcast" not in get_physical_plan(result)
    )
    assert_no_python_udfs(result)


def test_contamination_is_unchanged_with_broadcast_disabled(spark, monkeypatch):
    texts = [
        None,
        *[prose(n, 30) + f" {prose(0, 13)}" * (n % 9 == 0) for n in range(1, 60)],
    ]
    documents = make_corpus(spark, texts)
    benchmark = make_corpus(spark, [prose(0, 20)]).toDF("item_id", "text")
    expected = find_contamination(documents, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 0)
    assert (
        find_contamination(documents, benchmark).orderBy("doc_id").collect() == expected
    )
    assert sum(row.contaminated for row in expected) == 6
