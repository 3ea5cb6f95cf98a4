import os

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_root
from quarry.session import scratch_dir
from quarry.tables import read_table


def test_all_stages_with_columns_of_any_name(spark):
    """Documents with other columns pass every stage, and only texts that go
    are missing from the packed tokens."""
    folder = scratch_dir(spark, "tables")
    base = os.path.join(data_root(), "sf0.001")
    docs = read_table(spark, base, "documents")
    names = ["toxic", "lines", "full_text", "changed", "orphans", "found", "component_id", "label_doc"]
    docs.select("*", *[F.lit(n).alias(n) for n in names]).write.parquet(f"{folder}/documents.parquet")
    read_table(spark, base, "labels").write.parquet(f"{folder}/labels.parquet")
    left = read_table(spark, folder, "documents")
    sizes = [left.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = spark.createDataFrame(stage(spark, left, folder).toArrow())
        assert set(docs.columns + names) <= set(left.columns), name
        assert {r[0] for r in left.select("toxic").distinct().collect()} == {"toxic"}
        sizes.append(left.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    packed = corpus_pipeline.run(spark, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in left.select("doc_id").collect()}
