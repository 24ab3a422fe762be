"""Running Python over a text column while the rest of each row travels along untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsriver.session import ship_package, work_path


def map_texts(frame: DataFrame, make: Callable[[], Callable[[pa.Array], list]], fields: str,
              text: str = "text", keep: list[str] | None = None, beside: tuple[str, ...] = ()) -> DataFrame:
    """Two columns: ``row``, a struct of the columns in ``keep`` (all by default), and ``found``, a struct of ``fields``.

    ``make()`` runs once in each task and returns a function from an Arrow array
    of texts, and one for each column named in ``beside``, to one Python list or
    Arrow array for each field.  Because input
    columns stay inside ``row``, their names never clash with the new ones.
    """
    ship_package(frame.sparkSession)
    columns = frame.columns if keep is None else keep
    packed = frame.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                          F.col(f"`{text}`").cast("string").alias("text"),
                          *[F.col(f"`{c}`").alias(f"beside{i}") for i, c in enumerate(beside)])
    found = StructType.fromDDL(fields)
    schema = StructType().add(packed.schema["row"]).add("found", found)
    kinds = to_arrow_schema(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            values = function(*batch.columns[1:])
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, k.type) for v, k in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.StructArray.from_arrays(arrays, fields=list(kinds))],
                                             ["row", "found"])

    return packed.mapInArrow(run, schema)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back, so that later steps neither repeat nor lose it."""
    path = work_path(frame.sparkSession, "llm", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
