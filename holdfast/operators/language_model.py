"""Batch inference on the executors with a user-supplied language model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Takes a list of prompts and returns one response per prompt, in order. Must be picklable.
LanguageModel = Callable[[list[str]], Sequence[str | None]]


def complete_prompts(
    prompts: DataFrame, model: LanguageModel, output_column: str, batch_size: int = 32
) -> DataFrame:
    """Replace the ``prompt`` column with the model's response in ``output_column``.

    The model runs every time the result is evaluated. Materialize the result before reusing it:
    model calls cost money and may be non-deterministic.
    """
    passthrough_fields = [field for field in prompts.schema if field.name != "prompt"]

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                responses = pa.array(model(chunk["prompt"].to_pylist()), pa.string())
                if len(responses) != len(chunk):
                    raise ValueError(
                        f"{len(responses)} replies came back for {len(chunk)} prompts"
                    )
                yield chunk.drop_columns(["prompt"]).append_column(
                    output_column, responses
                )

    return prompts.mapInArrow(
        run_inference,
        StructType([*passthrough_fields, StructField(output_column, StringType())]),
    )
