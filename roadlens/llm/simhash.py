"""Near-duplicate detection by SimHash fingerprints and covering locality-sensitive hashing.

Texts whose 64-bit fingerprints differ in at most ``distance`` bits are linked, and linked
texts form groups. Comparing all pairs is out of the question, so each fingerprint is looked
up in ``2 ** (distance + 1) - 1`` tables, each of which hides some of its bits. The hidden
bits are chosen by a linear code (Pagh, "CoveringLSH", 2018) that leaves no gap: any two
fingerprints within the distance agree on all visible bits of at least one table.

Even inside a table no pairs are formed. Two fingerprints lie within an even distance exactly
if some value lies within half of it from both, so every candidate names the values around
it, and those that name the same value are linked. At most 65 fingerprints can name one value
(for a distance of 2), however many copies or near copies there are.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.tables import stored, unused_name

BITS = 64
#: Shingles whose bits are counted at a time, which bounds the memory for a very long text.
STEP = 50_000


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text over all its shingles, repeats included; zero without words.

    ASCII letters are lower-cased and ASCII white space parts the words. Each shingle's hash is
    its XXH64 with seed 42, and a bit is set if over half of the hashes have it.
    """
    from xxhash import xxh64_digest

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for first in range(0, shingles, STEP):
        part = words[first : first + min(STEP, shingles - first) + shingle_words - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(min(shingle_words, len(words))))))
        hashes = np.frombuffer(b"".join(map(xxh64_digest, joined, repeat(42))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > shingles).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(x.as_py(), shingle_words) for x in texts.cast(pa.binary())), pa.int64())

    return fingerprints(text.cast("string"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(distance: int) -> list[int]:
    """Visible bits of each table: every choice of ``distance`` bits is hidden by some mask."""
    codes = [1 + bit % (2 ** (distance + 1) - 1) for bit in range(BITS)]
    return [
        sum(1 << bit for bit, code in enumerate(codes) if (code & table).bit_count() % 2)
        for table in range(1, 2 ** (distance + 1))
    ]


def fingerprint_links(nodes: DataFrame, distance: int = 2) -> DataFrame:
    """Links that join all fingerprints within ``distance`` bits: columns node, other.

    ``nodes`` has one row per distinct fingerprint: columns fingerprint, node. Nodes around one
    value are linked to the smallest of them rather than to each other.
    """
    if distance < 0 or distance % 2:
        raise ValueError("the distance must be an even number of bits")
    tables = F.array(*(F.struct(F.lit(k).alias("table"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(covering_masks(distance))))
    seen = nodes.select("fingerprint", "node", F.explode(tables).alias("t")).select(
        "fingerprint", "node", "t.table", F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("visible")
    )
    shared = seen.groupBy("table", "visible").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    candidates = seen.join(shared, ["table", "visible"]).select("fingerprint", "node").distinct()
    changes = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    around = F.transform(F.array(*(F.lit(_signed(c)) for c in changes)), lambda c: F.col("fingerprint").bitwiseXOR(c))
    return (
        candidates.select("node", F.explode(around).alias("value"))
        .groupBy("value")
        .agg(F.collect_list("node").alias("near"))
        .filter("size(near) > 1")
        .select(F.explode("near").alias("node"), F.array_min("near").alias("other"))
        .filter("node != other")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The group of every document: doc_id, fingerprint (long), component_id (smallest id in it).

    Null, empty and blank texts have the fingerprint zero and are grouped like any other.
    Repeated rows stay; a document with a null id keeps its row and takes the id of its group's
    smallest other member, or null; an empty table gives no rows; other columns are ignored.
    """
    prints = stored(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(fingerprint_links(nodes.filter("node IS NOT NULL"), distance))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Exactly one row of every near-duplicate group, columns unchanged: that with the smallest id.

    Rows are judged by their text, so repeated rows leave one, and rows that share an id but not
    a text are all kept. A row with a null id stays only where its group has no other. Among
    rows with the smallest id the first in the stored order stays.
    """
    row, mark = unused_name(docs, "row"), unused_name(docs, "fingerprint")
    # row numbers are only fixed once they are stored
    numbered = stored(docs.withColumn(mark, fingerprint(F.col(text_column), shingle_words)).withColumn(row, F.monotonically_increasing_id()), "numbered")
    best = F.min(F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(row).alias("row"))).alias("best")
    nodes = stored(numbered.groupBy(F.col(mark).alias("fingerprint")).agg(best), "fingerprint-rows").select("fingerprint", "best", F.col("best.row").alias("node"))
    groups = connected_components(fingerprint_links(nodes.select("fingerprint", "node"), distance))
    component = F.coalesce("component", "node").alias("component")
    kept = nodes.join(groups, "node", "left").groupBy(component).agg(F.min("best").alias("best")).select(F.col("best.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)
