"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared lengths, which is what block-diagonal attention computes). Pieces are placed
from long to short, each into the open sequence that suits it best among those with
room in every capacity.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotline.llm.hashed_words import text_slices
from lotline.llm.storage import saved

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Pieces that one task packs together. More fill sequences no better.
GROUP_PIECES = 16_384

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def _byte_ranks(vocabulary: dict[str, int], added: set[str]) -> dict[bytes, int]:
    """Tokens as bytes. Byte-level vocabularies write bytes that don't print as characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in added}


@lru_cache(2)
def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, given the JSON text of a ``tokenizers`` file.

    Plain byte-level BPE is run by tiktoken, which gives the same ids in a fifth of the
    time; any other kind by ``tokenizers`` itself.
    """
    kind = json.loads(definition)
    model, before = kind["model"], kind["pre_tokenizer"] or {}
    special = {t["content"]: t["id"] for t in kind["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model.get("merges", [])]
    if (model["type"] == "BPE" and kind["normalizer"] is None and _BYTE_LEVEL.items() <= before.items()
            and not model.get("dropout") and not model.get("ignore_merges") and merged == sorted(merged)):
        fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, special_tokens=special,
                                 mergeable_ranks=_byte_ranks(model["vocab"], set(special)))
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    slow = Tokenizer.from_str(definition)
    slow.no_truncation()
    return lambda text: np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token pieces: (id_col, piece, start, length, ids_crc32).

    A document is its tokens and an end-of-text token. Longer ones than a sequence are
    cut so that all pieces but the first fill one. Null texts are empty.
    """
    definition = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition.value)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                rows: list[tuple[int, int, int, int, int]] = []
                for i, text in enumerate(batch.column(1)[a:b].to_pylist()):
                    ids = np.append(encode(text or ""), END_OF_TEXT).astype("<u4")
                    cuts = [*range(len(ids), 0, -sequence_tokens), 0][::-1]
                    rows += ((i, k, s, e - s, zlib.crc32(ids[s:e].tobytes()))
                             for k, (s, e) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)))
                i, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.record_batch({"id": batch.column(0)[a:b].take(pa.array(i)), "piece": piece.astype(np.int32),
                                       "start": start, "length": length, "ids_crc32": crc})

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, by_norm: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there.

    ``capacity`` is (tokens, documents, attention cost). Among sequences with room in
    all three, a piece takes the one with the smallest weighted norm of what would be
    left, or (``by_norm`` false) the largest weighted dot product of its needs and what
    is left. A capacity weighs as much as the pieces together ask of it.
    """
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1) / capacity
    weight = needs.mean(axis=0) / needs.mean(axis=0).sum() if len(needs) else np.ones(3)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = needs[order[-1]] if len(order) else 0
    room, open_names, n = np.empty((1024, 3)), np.zeros(1024, np.int64), 0
    used, made = np.zeros(len(lengths), np.int64), 0
    for i in order:
        need, left = needs[i], room[:n]
        fits = np.flatnonzero((left >= need - 1e-12).all(axis=1))
        if len(fits):
            rest = left[fits]
            best = fits[np.argmin(((rest - need) ** 2 @ weight)) if by_norm else np.argmax(rest @ (weight * need))]
        else:
            if n == len(room):
                alive = (room >= smallest - 1e-12).all(axis=1)
                n = int(alive.sum())
                room[:n], open_names[:n] = room[alive], open_names[alive]
                if n > len(room) // 2:
                    room, open_names = np.concatenate([room, room]), np.concatenate([open_names, open_names])
            best, n = n, n + 1
            room[best], open_names[best], made = 1.0, made, made + 1
        room[best] -= need
        sequence[i] = open_names[best]
        offset[i] = used[sequence[i]]
        used[sequence[i]] += lengths[i]
    return sequence, offset


def pack_documents(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, sequence_documents: int | None = None,
                   attention_cost: int | None = None, by_norm: bool = True) -> DataFrame:
    """Place every piece of every document: the columns of ``token_pieces``, sequence_id and offset.

    Pieces of one sequence follow each other without gaps. ``sequence_documents`` and
    ``attention_cost`` default to what a full sequence can reach anyway; a piece that
    alone exceeds the attention cost gets a sequence of its own. Pieces are dealt to
    groups at random and each group is packed by itself, which leaves about one
    sequence in some thousand part-filled. Other columns are ignored; null or repeated
    ids are packed like any other.
    """
    pieces = saved(token_pieces(df, tokenizer_file, id_col, text_col, sequence_tokens)
                   .withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, ceil(pieces.count() / GROUP_PIECES))
    capacity = np.array([sequence_tokens, sequence_documents or sequence_tokens, attention_cost or sequence_tokens**2],
                        np.float64)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity, by_norm)
        first = table.column("group")[0].as_py() << 32
        return table.drop_columns(["row", "group"]).append_column("sequence_id", pa.array(sequence + first)).append_column(
            "offset", pa.array(offset))

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "row"]
    return pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group").applyInArrow(
        pack, ", ".join([*kinds, "sequence_id long", "offset long"]))
