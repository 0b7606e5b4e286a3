from loglathe.llm.samples import sampling_hash, sample_hashes_per_label
from tests.support import assert_same_rows, collect_rows


def test_samples_lowest_distinct_hashes_per_label(spark):
    columns = "if(id < 3, 'rare', 'common') AS label", "least(id, 9000) AS v"
    df = spark.range(30_000).selectExpr(*columns)
    label_hashes = sorted(set(collect_rows(df.select("label", sampling_hash("v")))))
    assert_same_rows(
        collect_rows(sample_hashes_per_label(df, "label", "v", 50)),
        label_hashes[:50] + label_hashes[-3:],
    )
