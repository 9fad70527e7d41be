"""Token ids in binary shards that open quickly at any document.

A shard holds, in key order: a fixed header; the Zstandard dictionary all
shards share, trained on serialized id arrays, with its SHA-256; one
compressed frame per document; and an index (Arrow) of keys, token counts and
frame offsets.  Short documents compress well thanks to the dictionary, and
one document is read with one seek.
"""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from barsmith.llm.files import dictionary_of, file_system, new_file, read_each, sampled, trained_dictionary
from barsmith.llm.tokens import default_tokenizer, encoded_batches, word_encoder

MAGIC = b"TOKIDS01"
HEADER = "<8sB32sI"  # magic, bytes per id, dictionary hash, dictionary length
FOOTER = "<QQ8s"  # index offset, documents, magic


def id_dictionary(docs: DataFrame, key: str, text: str, path: str, end_id: int, width: str, documents: int, size: int) -> bytes:
    """Dictionary from at most ``documents`` documents, picked by a hash of their key."""
    picked = sampled(docs.select(key, text), key, text, documents).toPandas()[text]
    if picked.empty:
        return b""
    ids, bounds = word_encoder(path).encode(pa.array(picked, pa.string()), end_id)
    return trained_dictionary([ids[a:b].astype(width).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], size)


def write_token_files(
    docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 2, tokenizer: str | None = None,
    dictionary_documents: int = 2000, dictionary_bytes: int = 1 << 16,
) -> list[tuple[str, int, int]]:
    """Write all documents' ids, each followed by ``end_id``, in ascending key order.

    Returns ``(path, documents, tokens)`` per shard, in order: one entry for
    some megabytes of text.  NULL texts count as empty, NULL keys come first,
    and rows that share a key are ordered by their text.  An empty table gives
    no shard.  The dictionary is trained on a bounded number of documents,
    which affects only how well the rest compress.
    """
    path = tokenizer or default_tokenizer()
    width = "<u2" if word_encoder(path).full.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
    dictionary = id_dictionary(docs, key, text, path, end_id, width, dictionary_documents, dictionary_bytes)

    def write(batches):
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        first = next(batches, None)
        if first is None:
            return
        pack = zstandard.ZstdCompressor(3, dict_data=dictionary_of(dictionary)).compress
        with new_file(folder, shard, ".tokens") as (file, out):
            out.write(struct.pack(HEADER, MAGIC, int(width[2]), hashlib.sha256(dictionary).digest(), len(dictionary)) + dictionary)
            at, keys, counts, offsets = struct.calcsize(HEADER) + len(dictionary), [], [], []
            for part, ids, bounds in encoded_batches(_again(first, batches), path, end_id, key, text):
                ids = ids.astype(width)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    frame = pack(ids[a:b].tobytes())
                    out.write(frame)
                    offsets.append(at)
                    at += len(frame)
                keys.append(part)
                counts.append(np.diff(bounds))
            counts = np.concatenate(counts)
            index = pa.record_batch([pa.concat_arrays(keys), pa.array(counts), pa.array(offsets, pa.int64())], names=["key", "n_tokens", "offset"])
            with pa.ipc.new_stream(pa.PythonFile(out, mode="w"), index.schema) as stream:
                stream.write_batch(index)
            out.write(struct.pack(FOOTER, at, len(counts), MAGIC))
        yield pa.record_batch([[shard], [file], [len(counts)], [int(counts.sum())]], names=["shard", "path", "documents", "tokens"])

    ordered = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
    written = ordered.mapInArrow(write, "shard long, path string, documents long, tokens long").collect()
    return [(r.path, r.documents, r.tokens) for r in sorted(written)]


def _again(first, rest):
    yield first
    yield from rest


def read_document(path: str, place: int) -> np.ndarray:
    """Ids of the document at ``place`` of a shard, reading its frame alone."""
    system, inner = file_system(path)
    with system.open_input_file(inner) as file:
        width, dictionary, index, end = _opened(file)
        offsets = [*index.column("offset").to_pylist()[place : place + 2], end]
        frame = file.read_at(offsets[1] - offsets[0], offsets[0])
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=dictionary_of(dictionary)).decompress(frame), width)


def _opened(file) -> tuple[str, bytes, pa.RecordBatch, int]:
    head, foot = struct.calcsize(HEADER), struct.calcsize(FOOTER)
    magic, width, digest, length = struct.unpack(HEADER, file.read_at(head, 0))
    end, _, tail = struct.unpack(FOOTER, file.read_at(foot, file.size() - foot))
    dictionary = file.read_at(length, head)
    if magic != MAGIC or tail != MAGIC or hashlib.sha256(dictionary).digest() != digest:
        raise ValueError("not a complete token file, or its dictionary is damaged")
    index = pa.ipc.open_stream(file.read_at(file.size() - foot - end, end)).read_next_batch()
    return f"<u{width}", dictionary, index, end


def read_token_files(spark: SparkSession, shards: list[tuple[str, int, int]], key: str, key_type, ids: bool = True) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` and, if wanted, ``ids`` per document.

    ``start`` counts the ids of all documents before it, over all shards;
    the checksum is that of the ids as little-endian unsigned 32-bit numbers.
    """
    starts = np.cumsum([0, *(tokens for *_, tokens in shards)]).tolist()
    entries = [(path, start) for (path, *_), start in zip(shards, starts)]
    arrow = to_arrow_type(key_type)

    def read(entry):
        path, start = entry
        system, inner = file_system(path)
        with system.open_input_file(inner) as file:
            width, dictionary, index, end = _opened(file)
            unpack = zstandard.ZstdDecompressor(dict_data=dictionary_of(dictionary)).decompress
            counts, offsets = index.column("n_tokens").to_numpy(), [*index.column("offset").to_pylist(), end]
            starts = start + np.cumsum(counts) - counts
            for at in range(0, index.num_rows, 1000):
                last = min(at + 1000, index.num_rows)
                block = file.read_at(offsets[last] - offsets[at], offsets[at])
                found = [np.frombuffer(unpack(block[a - offsets[at] : b - offsets[at]]), width).astype("<u4") for a, b in zip(offsets[at:last], offsets[at + 1 : last + 1])]
                columns = [index.column("key").slice(at, last - at).cast(arrow), starts[at:last], [len(x) for x in found], [zlib.crc32(x) for x in found]]
                yield pa.record_batch([*columns, *([pa.array(found, pa.list_(pa.int64()))] if ids else [])], names=names)

    names = [key, "start", "n_tokens", "ids_crc32", *(["ids"] if ids else [])]
    schema = f"`{key}` {key_type.simpleString()}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * ids
    return read_each(spark, entries, read, schema)
