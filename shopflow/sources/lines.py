"""A user-defined, replayable streaming source of text lines.

The source serves ``(line_id, line)`` rows from Parquet files in a folder,
in ``line_id`` order. Its offset is the largest ``line_id`` served, so a
query can replay any range after a failure and a restarted query resumes
after its last committed offset. A micro-batch's range is split into
``partitions`` line-id slices that executors read in parallel, each with a
pushed-down range filter, so no single task or the driver holds the data.

Register once per session with ``spark.dataSource.register(LineSource)``
and read with ``spark.readStream.format("replayable_lines").option("path", folder)``.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "line_id bigint, line string"


class LineSlice(InputPartition):
    def __init__(self, low: int, high: int):
        super().__init__((low, high))
        self.low = low
        self.high = high


def _line_id_range(path: str) -> tuple[int, int]:
    """Smallest and largest line id in the folder (0 and -1 if it has no lines).

    Footer statistics give them; row groups without any are read.
    """
    low, high = [], []
    for fragment in ds.dataset(path, format="parquet").get_fragments():
        file = pq.ParquetFile(fragment.path, filesystem=fragment.filesystem)
        col = file.metadata.schema.to_arrow_schema().get_field_index("line_id")
        for rg in range(file.metadata.num_row_groups):
            stats = file.metadata.row_group(rg).column(col).statistics
            if stats is None or not stats.has_min_max:
                ids = pc.min_max(file.read_row_group(rg, columns=["line_id"])["line_id"]).as_py()
                found = (ids["min"], ids["max"])
            else:
                found = (stats.min, stats.max)
            if found[0] is not None:
                low.append(int(found[0]))
                high.append(int(found[1]))
    return (min(low), max(high)) if low else (0, -1)


class LineStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.partitions_per_batch = int(options.get("partitions", "4"))

    def initialOffset(self) -> dict:
        return {"line_id": _line_id_range(self.path)[0] - 1}

    def latestOffset(self) -> dict:
        return {"line_id": _line_id_range(self.path)[1]}

    def partitions(self, start: dict, end: dict):
        low, high = int(start["line_id"]), int(end["line_id"])
        if high <= low:
            return []
        step = max(1, -(-(high - low) // self.partitions_per_batch))
        return [LineSlice(lo, min(lo + step, high)) for lo in range(low, high, step)]

    def read(self, partition: LineSlice):
        field = ds.field("line_id")
        table = ds.dataset(self.path, format="parquet").to_table(
            columns=["line_id", "line"], filter=(field > partition.low) & (field <= partition.high))
        table = table.cast(pa.schema([("line_id", pa.int64()), ("line", pa.string())]))
        # Arrow batches go to the JVM without per-row conversion.
        yield from table.sort_by("line_id").to_batches()

    def commit(self, end: dict) -> None:
        return None


class LineSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "replayable_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return LineStreamReader(self.options)
