"""Test the size of the Arrow batches of HTML that a crawl sends to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Crawl
from shelftalk.sources.dataset import Dataset
from tests.support.builders import make_hb_feed
from tests.support.session import settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_pages_use_small_batches_unless_batch_size_is_configured(
    spark, tmp_path, monkeypatch
):
    @F.arrow_udf("long")
    def batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.repeat(pages.nbytes, len(pages))

    def get_max_batch_bytes():
        return Crawl(dataset)._parsed.agg(F.max("bytes")).first()[0]

    dataset = Dataset(spark, make_hb_feed(tmp_path).path)
    pages_df = spark.range(0, 200, 1, 1).select(
        batch_bytes(F.expr("lpad(id, 50000, ' ')")).alias("bytes")
    )
    monkeypatch.setattr(
        "shelftalk.collection.crawl.parse_pages", lambda *_args: pages_df
    )
    with settings(spark, {MAX_BATCH_BYTES_KEY: "8m"}):
        assert get_max_batch_bytes() > 7 << 20
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        assert get_max_batch_bytes() < 3 << 20
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
