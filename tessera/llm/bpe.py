"""Byte-level BPE encoding and decoding with a local rank file.

The ``tiktoken`` library encodes; Spark spreads the texts.  The rank file is read
once by the session that plans the job and travels with the function, so workers
need no access to it.  Its vocabulary fixes its size (under 1 MB for 50,000 ranks).
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from tessera.sources.tables import load

#: How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts are encoded in stretches of about this many characters.
STRETCH = 100_000
# No match of the split pattern runs on from visible text into white space.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def stretches(text: str, size: int = STRETCH) -> list[str]:
    """Cut a text where white space follows visible text, at least ``size`` characters apart.

    A match of the split pattern never crosses such a point, so the stretches encode to
    the same ids as the whole text.
    """
    parts, at = [], 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size)):
        parts.append(text[at:cut.start()])
        at = cut.start()
    return [*parts, text[at:]]


def _id_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    """The ids of each text, without an Arrow object for every single id."""
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
    return (values[start:end].tolist() for start, end in zip(ends, ends[1:]))


def codec(rank_path: str, pattern: str = SPLIT_PATTERN) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode`` (text to ids) and ``decode`` (ids to raw bytes).

    Null texts encode like empty ones, to no ids.  Strings that other vocabularies
    reserve as special tokens are ordinary text.  Ids that came from ``encode`` decode
    to the exact UTF-8 bytes of the text; unknown ids raise an error.
    """
    with open(rank_path, "rb") as file:
        ranks = file.read()

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks, pattern)
        # Packed stretch by stretch: Python integers of a whole batch would take nine times the memory.
        ids, ends = [np.zeros(0, np.int32)], [0]
        for text in texts:
            own = [np.array(encoding.encode_ordinary(part), np.int32) for part in stretches(text.as_py() or "")]
            ids += own
            ends.append(ends[-1] + sum(map(len, own)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        encoding = _encoding(ranks, pattern)
        return pa.array([encoding.decode_bytes(x) for x in _id_lists(ids)], pa.binary())

    # The optimizer would repeat a deterministic function for every use of its result.
    return encode.asNondeterministic(), decode


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of ``text`` in column ``to`` (replaced if it exists)."""
    return docs.withColumn(to, codec(rank_path)[0](F.col(text)))


@F.arrow_udf(StringType())
def _ids_digest(ids: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in _id_lists(ids)])


def token_round_trip(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = encode_documents(load(spark, data_dir, "documents").select("doc_id", "text"), rank_path, to="ids")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _ids_digest("ids").alias("ids_sha256"),
                       F.sha2(codec(rank_path)[1](F.col("ids")), 256).alias("decoded_sha256"))
