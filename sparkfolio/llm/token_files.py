"""Token ids of a corpus as flat binary files that readers map into memory.

A token set is a series of parts in ascending order of doc_id. Each part has three
flat little-endian files: ``ids`` (all token ids in a row, 16 bits each if the
vocabulary allows it, else 32), ``offsets`` (one 64-bit end per document, within the
part) and ``doc_ids`` (64 bits). ``parts`` lists them with the number of tokens and
documents that come before each, which are prefix sums over the parts. Documents
without an id come first; ``parts`` says how many of them each part begins with.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.storage import mapped, open_filesystem, write_file
from sparkfolio.llm.subwords import PieceEncoder, RunningText, blank_led_pieces, load_tokenizer
from sparkfolio.llm.text_arrays import text_groups


@dataclass(frozen=True)
class TokenPart:
    """One part: its folder, the width of its ids, and the tokens and documents before it."""

    folder: str
    id_type: str
    first_token: int
    first_document: int
    tokens: int
    documents: int
    without_id: int


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> list[TokenPart]:
    """Encode the texts of ``docs`` and write them to new parts under ``folder``.

    The tokenizer must be a byte-level one that keeps white space. ``end_id`` follows
    every document. Null texts count as empty, rows without a doc_id come
    before all others, and repeated ids keep all their rows.
    Each attempt at a task writes files of its own and only those of the attempt that
    succeeded are listed, so a lost executor leaves no wrong part.
    """
    size = max(load_tokenizer(tokenizer_file).get_vocab_size(), end_id + 1)
    id_type = "<u2" if size <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        encoder = PieceEncoder(tokenizer, blank_led_pieces, encode_pieces=RunningText(tokenizer))
        number = TaskContext.get().partitionId()
        part = f"{folder}/part-{number:05d}-{uuid.uuid4().hex}"
        files, path = open_filesystem(part)
        files.create_dir(path)
        tokens = documents = without_id = 0
        with (
            files.open_output_stream(f"{path}/ids") as ids_out,
            files.open_output_stream(f"{path}/offsets") as offsets_out,
            files.open_output_stream(f"{path}/doc_ids") as doc_ids_out,
        ):
            for batch in batches:
                doc_ids_out.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes())
                documents += len(batch)
                without_id += batch["doc_id"].null_count
                for texts in text_groups(batch["text"]):
                    ids, ends = encoder.encode(texts)
                    ids_out.write(np.insert(ids, ends, end_id).astype(id_type).tobytes())
                    ends = tokens + ends + np.arange(1, len(ends) + 1)
                    offsets_out.write(ends.astype("<i8").tobytes())
                    tokens = int(ends[-1])
        row = {"number": number, "part": part, "tokens": tokens, "documents": documents, "without_id": without_id}
        yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Rows of one doc_id stay in one part, in the order of their texts; those without one are spread by their texts.
    order = ["doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    found = ordered.mapInArrow(write, "number long, part string, tokens long, documents long, without_id long").collect()
    found = sorted((r for r in found if r["documents"]), key=lambda r: r["number"])
    first_tokens = accumulate((r["tokens"] for r in found), initial=0)
    first_documents = accumulate((r["documents"] for r in found), initial=0)
    parts = [
        TokenPart(r["part"], id_type, token, document, r["tokens"], r["documents"], r["without_id"])
        for r, token, document in zip(found, first_tokens, first_documents)
    ]
    lines = [f"{p.folder}\t{p.id_type}\t{p.first_token}\t{p.first_document}\t{p.tokens}\t{p.documents}\t{p.without_id}\n" for p in parts]
    write_file(f"{folder}/parts", "".join(lines).encode())
    return parts


def token_set(folder: str) -> list[TokenPart]:
    """The parts of a token set that was written to ``folder``."""
    files, path = open_filesystem(f"{folder}/parts")
    with files.open_input_stream(path) as source:
        lines = source.read().decode().splitlines()
    return [TokenPart(a, b, *map(int, rest)) for a, b, *rest in (line.split("\t") for line in lines)]


def read_token_files(spark: SparkSession, folder: str, documents_per_task: int = 20_000) -> DataFrame:
    """Each document of a token set: doc_id, start (tokens before it), n_tokens and ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers. Large
    parts are shared out among tasks, and each maps only what it reads.
    """
    ranges = [
        (p.folder, p.id_type, p.first_token, first, min(first + documents_per_task, p.documents), p.without_id)
        for p in token_set(folder)
        for first in range(0, p.documents, documents_per_task)
    ]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = mapped(f"{row['part']}/ids", row["id_type"])
                offsets = mapped(f"{row['part']}/offsets", "<i8")
                doc_ids = mapped(f"{row['part']}/doc_ids", "<i8")
                first, stop = row["first"], row["stop"]
                ends = offsets[first:stop]
                starts = np.r_[offsets[first - 1] if first else 0, ends[:-1]]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                named = pa.array(doc_ids[first:stop], mask=np.arange(first, stop) < row["without_id"])
                yield pa.record_batch(
                    [named, starts + row["first_token"], ends - starts, np.array(sums, np.int64)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    table = spark.createDataFrame(ranges, "part string, id_type string, first_token long, first long, stop long, without_id long")
    table = table.repartition(max(1, len(ranges)), "part", "first")
    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
