"""Token sequences in fixed-stride binary files, in training order."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.storage import stored
from taktline.llm.text import ENCODED, blocks, mix, text_bytes
from taktline.llm.tokens import load_encoder

PER_SHARD = 1 << 16
_ROUNDS = 4


def permute(places: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. total - 1, applied to ``places``.

    A Feistel network permutes the next even power of two; what falls outside
    the range is permuted again until it falls inside.
    """
    half = np.uint64(max(1, (int(total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key << 8))
    out = places.astype(np.uint64)
    left = np.arange(len(out))
    while len(left):
        high, low = out[left] >> half, out[left] & mask
        for k in keys:
            high, low = low, high ^ (mix(low + k) & mask)
        out[left] = (high << half) | low
        left = left[out[left] >= total]
    return out.astype(np.int64)


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str, stride: int = 512, end_id: int = 0,
                       key: int = 1, per_shard: int = PER_SHARD) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and write their sequences in a random
    but repeatable training order under ``folder``, which all executors must
    reach. Returns one row per sequence: doc_id, piece, length, ids_crc32,
    slot, shard, byte_offset.

    Each document's ids, closed by ``end_id``, are cut into sequences of
    ``stride`` ids; the last one is filled up with ``end_id``. The keyed
    permutation gives every sequence a slot. File number slot // per_shard
    holds it at a fixed place, so a reader continues from any slot without an
    index. ``layout.json`` names the sizes. Null and empty texts are one
    sequence of the closing id.

    The documents are tokenised twice, first to count sequences, which costs
    less than keeping the ids between. Both passes must see the rows in the
    same order, as scans of files do; a task that finds another order fails.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def sequences(batch: pa.RecordBatch) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        encoder = load_encoder(tokenizer)
        data, offsets = text_bytes(batch.column("text"))
        for i, j in blocks(offsets, ENCODED):
            ids, ends = encoder.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            yield batch.column("doc_id").slice(i, j - i).to_pylist(), ids, ends

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, most = 0, 0, 0
        for batch in batches:
            for names, ids, ends in sequences(batch):
                total += int((np.diff(ends) // stride + 1).sum())
                most = max(most, int(ids.max(initial=0)))
                seen = zlib.crc32(repr(names).encode(), seen)
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()]), "total": pa.array([total]),
                               "seen": pa.array([seen]), "most": pa.array([most])})

    # One row per input partition.
    parts = {r.part: r for r in rows.mapInArrow(count, "part long, total long, seen long, most long").collect()}
    first, total = {}, 0
    for part in sorted(parts):
        first[part] = total
        total += parts[part].total
    width = "<u2" if max([end_id, *(r.most for r in parts.values())]) < 1 << 16 else "<u4"
    size = stride * np.dtype(width).itemsize
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/layout.json") as out:
        out.write(json.dumps({"sequences": total, "stride": stride, "dtype": width, "per_shard": per_shard}).encode())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        index, seen = first[part], 0
        for batch in batches:
            for names, ids, ends in sequences(batch):
                seen = zlib.crc32(repr(names).encode(), seen)
                counts = np.diff(ends) // stride + 1
                slots = permute(np.arange(index, index + counts.sum()), total, key)
                index += len(slots)
                docs, pieces, lengths, held = [], [], [], []
                for name, a, b in zip(names, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], end_id).astype(width)
                    for piece, start in enumerate(range(0, len(own), stride)):
                        docs.append(name)
                        pieces.append(piece)
                        held.append(own[start:start + stride].tobytes())
                        lengths.append(min(stride, len(own) - start))
                yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "piece": pa.array(pieces, pa.int32()),
                                       "length": pa.array(lengths, pa.int64()), "slot": pa.array(slots),
                                       "ids": pa.array(held, pa.binary())})
        if seen != parts[part].seen:
            raise RuntimeError("the documents came in another order than when they were counted; store them first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        shard, out, mine = -1, None, f"{root}/{uuid.uuid4().hex}.part"
        fill = np.full(stride, end_id, width).tobytes()

        def close() -> None:
            if out:
                out.close()
                store.move(mine, f"{root}/shard-{shard:06d}.bin")

        for batch in batches:
            slots = batch.column("slot").to_numpy()
            held = batch.column("ids").to_pylist()
            for slot, ids in zip(slots.tolist(), held, strict=True):
                if slot // per_shard != shard:
                    close()
                    shard, out = slot // per_shard, store.open_output_stream(mine)
                out.write(ids + fill[len(ids):])
            yield pa.record_batch([*batch.columns[:3], pa.array([zlib.crc32(x) for x in held], pa.int64()),
                                   pa.array(slots), pa.array(slots // per_shard), pa.array(slots % per_shard * size)],
                                  names=["doc_id", "piece", "length", "ids_crc32", "slot", "shard", "byte_offset"])
        close()

    shards = max(1, -(-total // per_shard))
    placed = rows.mapInArrow(place, "doc_id long, piece int, length long, slot long, ids binary")
    return stored(placed.repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
                  .mapInArrow(write, "doc_id long, piece int, length long, ids_crc32 long, slot long, "
                                     "shard long, byte_offset long"))


def read_slots(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """The sequences from slot ``start`` on, in training order."""
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/layout.json") as file:
        layout = json.loads(file.read())
    size = layout["stride"] * np.dtype(layout["dtype"]).itemsize
    while start < layout["sequences"]:
        shard, place = divmod(start, layout["per_shard"])
        with store.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
            file.seek(place * size)
            while len(held := file.read(size)) == size:
                yield np.frombuffer(held, layout["dtype"])
                start += 1
