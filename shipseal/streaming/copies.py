"""Map-side deduplication ahead of stateful streaming operators."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batch(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Unlike its batch counterpart, a streaming ``dropDuplicates`` has no map-side aggregation, so every copy of a heavily
    duplicated row is shuffled to the same task. This leaves one copy per Arrow batch (10,000 rows by default).
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())
