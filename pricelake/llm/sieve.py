"""Filter a corpus for candidate duplicates at scan time, so that no other text is shuffled.

Candidate ids are hashed into bitmaps of 2**26 bits. If a single bitmap stays sparse, it is
broadcast. Otherwise, the corpus files are hash-partitioned across as many bitmaps as needed. These
are written to the shared checkpoint folder, and each task opens only those for the files it reads.
"""

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from pricelake.llm.array_files import map_arrays, write_arrays
from pricelake.llm.corpus import document_id, nest_document
from pricelake.sources.files import Location
from pricelake.sources.scratch import materialize, create_scratch_folder

# This many members set about 6% of a bitmap's bits.
MEMBERS_PER_BITMAP = 2**22

_BITMAP_WORDS = 2**20
_MAX_BITMAPS = 2**16


def origin(docs: DataFrame) -> Column:
    """Return a hash of each row's source file path, or zero if file metadata is unavailable."""
    try:
        file_hash = F.hash(docs.metadataColumn("_metadata")["file_path"])
        # Some plans resolve the metadata column but fail to propagate it.
        docs.select(file_hash)
    except AnalysisException:
        file_hash = lit(0)
    return file_hash.alias("origin")


class BitmapFilter:
    """Approximate filter for documents whose ``doc_id`` and ``origin`` are in ``members``.

    The false positive rate is proportional to the bitmap's fill ratio, so the caller must verify
    matches. A row must have the same origin on every read, as it does in a table written to disk.
    """

    def __init__(self, members: DataFrame):
        positions = materialize(members.select("origin", *_bitmap_position()))
        num_bitmaps = min(
            math.ceil(positions.count() / MEMBERS_PER_BITMAP), _MAX_BITMAPS
        )
        self._bitmaps = (
            _StoredBitmaps(positions, num_bitmaps)
            if num_bitmaps > 1
            else _BroadcastBitmap(positions)
        )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``doc`` struct, with a ``caught`` flag for possible members."""
        is_candidate = coalesce("bits", lit(0)).bitwiseAND(col("bit")) != 0
        return self._bitmaps.look_up(docs).select("doc", is_candidate.alias("caught"))

    def split(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split documents into definite non-members and possible members."""
        marked = self.mark(docs)
        return marked.filter("NOT caught").select("doc.*"), marked.filter(
            "caught"
        ).select("doc.*")


class _BroadcastBitmap:
    """A single bitmap for all files, stored as a table of at most 2**20 pairs of longs."""

    def __init__(self, positions: DataFrame):
        self._words = positions.groupBy("word").agg(bit_or("bit").alias("bits"))

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc`` with its ``bit`` mask and the ``bits`` of its bitmap word."""
        return nest_document(docs, *_bitmap_position()).join(
            broadcast(self._words), "word", "left"
        )


class _StoredBitmaps:
    """One bitmap file for each hash bucket of origins that contains a member."""

    def __init__(self, positions: DataFrame, num_bitmaps: int):
        spark = positions.sparkSession
        folder = Location(spark, create_scratch_folder(spark, "sieve")).qualified()

        def write_bitmap(words: pa.Table) -> pa.Table:
            bitmap = np.zeros(_BITMAP_WORDS, np.int64)
            bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
            # Use a unique file per attempt, so a failed task's partial output is never read.
            uri = f"{folder}/{uuid.uuid4().hex}"
            write_arrays(uri, [bitmap])
            return pa.table({"number": words["number"][:1], "uri": [uri]})

        self._count = num_bitmaps
        grouped = positions.groupBy(self._number(col("origin")), "word")
        words = grouped.agg(bit_or("bit").alias("bits")).groupBy("number")
        self._uris = dict(
            words.applyInArrow(write_bitmap, "number int, uri string").collect()
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc`` with its ``bit`` and its word's ``bits``. Text stays in the JVM."""
        uris = self._uris

        def read_bits(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            load_bitmap = lru_cache(maxsize=2)(map_arrays)
            for batch in batches:
                bitmap_ids, word_indices = (column.to_numpy() for column in batch)
                bits = np.zeros(len(word_indices), np.int64)
                for bitmap_id in uris.keys() & np.unique(bitmap_ids).tolist():
                    (bitmap,), mask = (
                        load_bitmap(uris[bitmap_id]),
                        bitmap_ids == bitmap_id,
                    )
                    bits[mask] = bitmap[word_indices[mask]]
                yield pa.array(bits)

        positions = nest_document(docs, self._number(origin(docs)), *_bitmap_position())
        return positions.withColumn(
            "bits", arrow_udf(read_bits, "long")("number", "word")
        )

    def _number(self, file_hash: Column) -> Column:
        return pmod(file_hash, lit(self._count)).alias("number")


def _bitmap_position() -> tuple[Column, Column]:
    """Return a document's bitmap ``word`` index and its ``bit`` mask within that word."""
    id_hash = xxhash64(document_id())
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return pmod(id_hash, lit(_BITMAP_WORDS)).alias("word"), bit.alias("bit")
