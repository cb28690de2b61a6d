"""What several operators need: results that survive lost executors, and filters on texts."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.text import batches


def checkpoint(df: DataFrame) -> DataFrame:
    """Write rows to the session's shared checkpoint folder and read them from there.

    The folder is that of ``spark.checkpoint.dir``. A local session without one
    gets a new temporary folder; a cluster without one raises an error.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def keep_rows(docs: DataFrame, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose ``text`` ``decide`` gives true.

    ``decide`` gets an array of whole texts at a time and returns one boolean each.
    """

    def keep(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in data:
            for part in batches(whole, most=2 << 20):
                yield part.filter(pa.array(decide(part.column("text")), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
