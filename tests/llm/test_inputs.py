"""Tests that inputs with few row groups are rebalanced across cores and others are read as is."""

import pytest
from pyspark.sql.functions import input_file_name

from barflow.llm import inputs
from tests.llm.corpus import to_multiset


def write_and_load_documents(spark, data_dir, n_rows, n_files):
    """Write and reload documents with null and duplicate IDs and texts, one row group per file."""
    docs = spark.range(n_rows, numPartitions=n_files).selectExpr(
        "nullif(id % 1000, 7) AS doc_id", "nullif(repeat('a ', id % 5), 'a ') AS text"
    )
    docs.write.parquet(str(data_dir / "documents"))
    return spark.read.parquet(str(data_dir / "documents"))


def test_single_row_group_is_rebalanced_preserving_all_rows(spark, tmp_path):
    docs = write_and_load_documents(spark, tmp_path, 4000, n_files=1)
    rebalanced = inputs.rebalance_input(docs, cores=8)
    assert to_multiset(rebalanced) == to_multiset(docs)
    assert [n for _, n in rebalanced.groupBy(input_file_name()).count().collect()] == [
        500
    ] * 8


@pytest.mark.parametrize(("n_rows", "n_files"), [(4000, 8), (1999, 1), (0, 1)])
def test_rebalance_skips_well_partitioned_small_and_empty_tables(
    spark, tmp_path, n_rows, n_files
):
    docs = write_and_load_documents(spark, tmp_path, n_rows, n_files)
    assert inputs.rebalance_input(docs) is docs
