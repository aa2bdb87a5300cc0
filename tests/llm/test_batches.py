from __future__ import annotations

import pyarrow.compute as pc

from holdfast.llm.batches import sanitise_text, with_computed_columns
from tests.llm.support import make_documents_df


def test_kernel_processes_each_row_once_after_filter_pushdown(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def compute_columns(texts):
        rows_processed.add(len(texts))
        return pc.utf8_length(texts), pc.utf8_upper(texts)

    documents = make_documents_df(spark, enumerate(["skipped", "a", None, "abc"]))
    result = with_computed_columns(
        documents, sanitise_text(), lambda: compute_columns, "length long, upper string"
    )
    assert result.filter("length > 1 AND doc_id > 0").collect() == [
        (3, "abc", 3, "ABC")
    ]
    assert rows_processed.value == 3
